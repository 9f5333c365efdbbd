"""End-to-end jobs that run on a dataset directory.

Each job has an entry point that takes ``(spark, data_dir)``, returns its result as a DataFrame,
and writes any output to a new workspace under ``spark.checkpoint.dir``. A companion function
implements the job's logic on caller-supplied DataFrames, topics and tables.
"""
