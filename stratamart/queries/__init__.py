"""Entry points for all jobs and reports. Each takes `(spark, extract_folder)` and returns a DataFrame.

They preview a job's effect on a warehouse extract (see `sources.extract`). Jobs that write run in an isolated
sandbox and never modify the extract. Queries that can be expressed in plain SQL have a `.sql` file of the same
name alongside them, and the tests compare the two results.
"""
