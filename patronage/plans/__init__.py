"""Batch jobs. Each takes a SparkSession and a shop's data directory, and returns a DataFrame.

Settings are keyword arguments. Jobs that write tables or reports accept ``output_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``. Unless a job states otherwise, input is processed as is:
duplicates and refunds are included, labels are matched exactly, and amounts are exact to the cent.
"""
