"""Statistics on the student table: sketches, samples, margins of error and adjustments."""
