"""Column expressions shared by the operators (all built-in Spark functions)."""

from tourspark.functions import columns

__all__ = ["columns"]
