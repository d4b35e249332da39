"""Silver layer: decoded fact tables, dimensions, and results joined to their targets."""
