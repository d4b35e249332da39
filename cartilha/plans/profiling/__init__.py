"""Data profiling of the raw tables, run before building downstream layers."""
