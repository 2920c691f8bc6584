"""Connected components of a graph held as a DataFrame of links."""

from vitrine.operators.graphs import connected_components

__all__ = ["connected_components"]
