"""Bronze layer: unmodified source tables and comparisons between extractions."""
