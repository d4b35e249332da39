"""A medallion data lake for an annual child literacy assessment, built on Spark DataFrames."""

__version__ = "0.1.0"
