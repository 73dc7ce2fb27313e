"""Batch jobs.

Each job takes a SparkSession and `tables`, the input directory, and returns a DataFrame. Jobs that
write tables or models also take `output`, the output directory, which defaults to a new directory
under `spark.checkpoint.dir`. Rerunning with the same `output` resumes or overwrites the prior run.

Each `*_sql` module holds DuckDB reference queries that the tests compare with the matching jobs.
"""
