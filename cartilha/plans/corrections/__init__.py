"""Batch jobs that process the corrections feed for municipal results."""
