"""End-to-end jobs.

Each job takes a SparkSession and the folder that holds the input tables (one
`<name>.parquet` per table) and returns the result as a DataFrame.  Jobs that write
output take an optional output folder; by default they write below the session's
checkpoint folder.
"""
