"""Privacy controls for publishing student data without identifying individuals."""
