"""Checkpointed Structured Streaming queries.

Each module offers the stream transformation (usable on a batch DataFrame
too, giving the same answer) and a ``run_*`` helper that starts the query
with a checkpoint, so a stopped query resumes after its last committed batch.
"""
