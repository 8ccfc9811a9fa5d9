"""Load, validate and analyse large publication catalogs with PySpark."""

__version__ = "0.1.0"
