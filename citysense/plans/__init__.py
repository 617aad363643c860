"""Jobs: each takes a SparkSession and the folder holding the input tables
(``<name>.parquet``) and returns the job's result as a DataFrame. Jobs that
store output write it under the session's shared checkpoint folder."""
