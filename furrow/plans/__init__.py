"""Jobs grouped by domain. Each job is a function that takes `(spark, data_dir)` and returns a DataFrame.

Jobs that persist output also take `Settings`, which sets the output location and whether to run continuously.
"""
