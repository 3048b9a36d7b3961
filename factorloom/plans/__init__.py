"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``out_dir``. If it is omitted, they write to a temporary directory
under ``spark.checkpoint.dir`` that exists for the lifetime of the Spark application.
"""
