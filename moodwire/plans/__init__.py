"""End-to-end jobs and reports over a folder of tables. Each job takes the SparkSession and the
folder holding the tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame, unless
it must write first (then it writes under the session's shared folder and returns what it
wrote, read back)."""
