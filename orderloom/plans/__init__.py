"""End-to-end batch jobs that read inputs, transform them and write the results.

Every job is safe to rerun after a failure. If no `output_dir` is given, it writes to a new
directory under `spark.checkpoint.dir`.
"""
