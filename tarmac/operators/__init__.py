"""Reusable DataFrame operators the analyses are built from."""

from tarmac.operators.aggregates import best_by, count_by, mean_by, rate_by, sum_by
from tarmac.operators.ranking import ranked_list, sort_by, top_k, top_k_per_group
from tarmac.operators.reshape import departs_after, departs_before, explode_endpoints, known, on_route

__all__ = [
    "best_by",
    "count_by",
    "departs_after",
    "departs_before",
    "explode_endpoints",
    "known",
    "mean_by",
    "on_route",
    "rate_by",
    "ranked_list",
    "sort_by",
    "sum_by",
    "top_k",
    "top_k_per_group",
]
