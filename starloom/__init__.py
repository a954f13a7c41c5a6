"""Starloom: load retail sales into a star schema and analyse them with Spark."""

from starloom.star import Star

__all__ = ["Star"]
