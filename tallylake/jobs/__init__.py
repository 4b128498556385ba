"""Built-in jobs that run on a directory of input tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also accept
`lake_root`; if it is omitted, a new lake is created in the cluster's shared directory.
"""
