"""Connected components of a table of links."""

from railpulse.operators.components import components

__all__ = ["components"]
