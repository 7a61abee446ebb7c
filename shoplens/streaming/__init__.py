"""Structured Streaming versions of the daily log loads.

Both streams apply the batch jobs' parsing to every micro-batch through
``foreachBatch``.  Each micro-batch is written under its own ``batch=<id>``
folder in overwrite mode, so a batch replayed after a failure replaces its
own earlier output and nothing is duplicated; the checkpoint records which
input files were consumed, so a restart resumes where the last committed
batch ended.
"""

from shoplens.streaming.ingest import app_log_stream, read_stream_table, search_log_stream

__all__ = ["app_log_stream", "read_stream_table", "search_log_stream"]
