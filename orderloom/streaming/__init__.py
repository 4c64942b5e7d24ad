"""Streaming jobs that incrementally update tables as new input files arrive.

Late data is never dropped, so the jobs use neither watermarks nor Spark's state store. State is
stored in Parquet tables, and each micro-batch accesses only the partitions it needs. Lookup tables
are joined per micro-batch, so they can be any size, and only that batch's hot keys are salted.

Each job takes an `output_dir`, which also holds its checkpoints: rerunning with the same directory
resumes from the last checkpoint. By default, a job processes all available data and returns its
output table. With a trigger `interval` such as '5 minutes', it keeps running.
"""
