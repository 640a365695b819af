"""Incremental versions of the jobs, each resumable from a durable checkpoint."""
