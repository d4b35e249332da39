"""Data quality: raw table expectations, the silver quality gate and diagnostic queries."""
