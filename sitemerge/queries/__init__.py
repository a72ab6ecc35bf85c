"""Built-in jobs. Each takes a SparkSession and an extract directory and returns a DataFrame.

Jobs that write tables publish them to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``, and log the output path.
"""
