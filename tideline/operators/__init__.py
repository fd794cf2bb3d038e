"""Relational building blocks reused by the domain jobs."""

from tideline.operators.latest import first_delivery, latest_version, one_per_key
from tideline.operators.stats import lower_median, percent_rank_avg

__all__ = ["first_delivery", "latest_version", "lower_median", "one_per_key", "percent_rank_avg"]
