"""Public-safety incident analytics on Spark.

Cleans and profiles police-report exports, resolves places, builds and
forecasts daily incident series, and trains and applies risk-scoring models,
all as DataFrame, MLlib and Structured Streaming jobs over whole tables.
"""

__version__ = "0.1.0"
