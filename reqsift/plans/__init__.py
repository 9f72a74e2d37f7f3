"""Ready-to-run batch jobs over a directory of tables.

Every job takes a SparkSession and the input table directory, and returns its main
result. Jobs that write files also accept ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
