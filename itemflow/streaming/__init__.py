"""Structured Streaming versions of the validation, merge, ingest, crawl and load jobs.

Every stream reads files of a landing folder (``readStream`` over Parquet, optionally a few
files per trigger) and keeps its progress in a checkpoint folder, so a stopped stream resumes
where it left off.  Outputs are either the exactly-once file sink or a versioned table written
from ``foreachBatch`` with the batch id as version number, which makes a replayed batch
rewrite the same version instead of applying twice.
"""
