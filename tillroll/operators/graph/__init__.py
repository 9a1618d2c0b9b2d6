"""A property graph backed by vertex and edge DataFrames, and graph algorithms that run on it."""

from tillroll.operators.graph.property_graph import Graph

__all__ = ["Graph"]
