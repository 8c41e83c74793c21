"""Idempotent batch jobs. Each takes its input and output locations as arguments."""
