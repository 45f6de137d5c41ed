"""Load, index and search a national address classifier with Spark."""

__version__ = "0.1.0"
