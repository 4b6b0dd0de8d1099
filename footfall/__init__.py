"""Footfall: clickstream and ad-click analytics for an online shop, on PySpark."""

__version__ = "0.1.0"
