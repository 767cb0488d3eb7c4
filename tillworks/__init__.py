"""E-commerce order analytics on Apache Spark: cleaning, loading, analysis, reports and streaming."""

from tillworks.model import Shop

__all__ = ["Shop"]
