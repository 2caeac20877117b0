"""Structured Streaming versions of the jobs.

Each job reads its table as a file stream, keeps running state in Spark's
checkpointed state store, writes plain Parquet files, and resumes
from its checkpoint after a stop: rows already counted are not counted
again and rows not yet seen are not lost. No row is dropped for lateness,
so there is no watermark; state is bounded by the number of keys.
"""
