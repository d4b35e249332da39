"""Structured Streaming jobs that apply corrections between the yearly batch loads.

Events may be arbitrarily late, duplicated or out of order, so no job uses a watermark. State is
stored in tables instead, and results do not depend on delivery order, batch sizes or restarts.
"""
