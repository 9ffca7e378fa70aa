"""Reports and batch jobs that connect operators to input and output locations.

Each takes a SparkSession and `data_dir`, the input table directory, and returns a DataFrame. Jobs
that write output also take `output_dir`, which defaults to a new path in the shared directory.
The `*_sql` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
