"""Data quality checks for each gate, and audits that list the rows causing a failure."""
