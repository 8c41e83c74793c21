"""Validate, publish, deduplicate and analyse medical-imaging metadata on Spark."""

__version__ = "0.1.0"
