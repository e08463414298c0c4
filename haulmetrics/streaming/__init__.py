"""Structured Streaming versions of the incremental jobs.

Every query here checkpoints its progress and writes its sink idempotently
per micro-batch (a batch's output replaces the output of the same batch id),
so a restart after a failure neither loses nor double counts rows.
"""
