"""Incremental analytics on order and text streams, built on Spark Structured Streaming."""

from tallybrook.streaming.job import Job, JobPaths

__all__ = ["Job", "JobPaths"]
