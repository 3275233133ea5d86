"""Built-in jobs for the tree register.

Every job takes a SparkSession and the folder containing the register's tables, and returns a
DataFrame. Jobs that write data also take an ``output`` folder, which defaults to a new folder
under ``spark.checkpoint.dir``. Jobs never modify the register's source files.
"""
