"""The raw-to-gold pipeline, and recovery from quality gate failures."""
