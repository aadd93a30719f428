"""Structured Streaming jobs: enrichment, detection and window counting.

Each job reads a message topic, applies the same DataFrame transforms as
the batch jobs and appends to another topic or to a metrics sink, keeping
its offsets and state in its own checkpoint so that a restart resumes
where it stopped.
"""
