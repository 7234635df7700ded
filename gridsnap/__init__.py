"""Turn captured report pages of store portals into validated, queryable tables with Spark."""

__version__ = "0.1.0"
