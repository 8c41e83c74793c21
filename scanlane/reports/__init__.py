"""Read-only reports on intake, the topic, the worker, their logs and the store."""
