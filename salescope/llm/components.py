"""Connected components, for the groups of near-duplicate documents."""

from salescope.operators.components import connected_components

__all__ = ["connected_components"]
