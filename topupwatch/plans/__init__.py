"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``<name>.parquet``) and returns its result as a DataFrame."""
