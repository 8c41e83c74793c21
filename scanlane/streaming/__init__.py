"""Streaming jobs. Each returns its running query and resumes from its checkpoint."""
