"""Built-in jobs over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs never modify the dataset. Any tables they write go to a temporary warehouse in the shared
directory. To persist tables, call the underlying functions with your own warehouse.
"""
