"""Build, validate and query analytical tables with PySpark."""

__version__ = "0.1.0"
