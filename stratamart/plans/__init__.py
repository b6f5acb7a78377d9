"""Jobs that modify the warehouse. Each reads stored tables, commits its result, and is safe to rerun."""
