"""Analyses for education managers, computed from the refined tables."""
