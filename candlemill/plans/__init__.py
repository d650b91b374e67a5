"""Named queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

They bind the library's transforms and jobs to the standard inputs and parameters. Output is
written to a new folder under ``spark.checkpoint.dir``; call the job directly to choose the path.
"""
