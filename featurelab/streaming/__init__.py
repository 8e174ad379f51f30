"""Structured Streaming versions of the incremental jobs.

Sources are landing folders of Parquet files, read in arrival order a few
files per micro-batch.  Every query records its progress in a checkpoint
location given by the caller (on a cluster, a folder under the shared
``spark.checkpoint.dir``); a stopped query restarted on the same checkpoint
resumes after the last committed batch.
"""
