"""Structured Streaming forms of the jobs.

Each job reads a log as a stream, keeps what it must remember in Spark's
state store, writes its sinks idempotently per micro-batch (or through the
exactly-once file sink) and checkpoints progress, so a stopped job resumes
from its checkpoint with nothing lost or repeated.
"""
