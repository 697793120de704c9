"""Structured Streaming jobs over arriving result files.

Every job keeps its progress in a checkpoint folder, so stopping and restarting it resumes
where it left off. Output goes through ``foreachBatch`` sinks that are idempotent per
micro-batch id, so a batch replayed after a failure neither loses nor repeats rows.
"""
