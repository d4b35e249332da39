"""Batch jobs, organized into one package per subject area.

Each package's modules take and return DataFrames. Its ``queries`` module runs them on a directory
of raw tables, and its ``sql`` directory holds equivalent SQL that the tests use as a reference.
Queries that persist data write to the given ``lake``, or to a new one if none is provided.
"""
