"""Batch jobs that read from an input path and write their results to storage.

Every job writes through ``topicmill.sources.commits``: a rerun replaces the output, and a failed run
leaves the previous output intact.
"""
