"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

The input directory is never modified. Queries that run a job use a copy under the shared checkpoint directory.
"""
