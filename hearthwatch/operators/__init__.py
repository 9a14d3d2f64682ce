"""Reusable DataFrame operators built from Spark's own joins, windows and aggregates."""

from hearthwatch.operators.asof import latest_at_or_before
from hearthwatch.operators.sessions import sessionize
from hearthwatch.operators.skew import join_split

__all__ = [ "join_split", "latest_at_or_before", "sessionize"]
