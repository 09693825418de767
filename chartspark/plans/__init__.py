"""Built-in queries and jobs over a data directory. Each takes `(spark, data_dir)`.

These are thin wrappers that pass the input tables to the library. Jobs that write tables and
reports also take `out_dir`. Pass the same directory again to resume; if it is omitted, the job
starts from scratch in the shared directory.
"""
