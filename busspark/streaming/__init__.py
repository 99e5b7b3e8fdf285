"""Structured Streaming jobs: the batch jobs run per micro-batch, idempotently."""
