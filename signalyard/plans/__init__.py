"""Jobs over a folder of the collector's tables, one function per job.

Each takes (spark, folder) plus keyword parameters and returns a DataFrame;
jobs that write (ingest, log maintenance, syncs) write below the session's
shared folder (spark.checkpoint.dir) and return what they wrote, read back.
"""
