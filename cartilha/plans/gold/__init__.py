"""Gold layer: aggregated analytical tables with no student-level or school-level records."""
