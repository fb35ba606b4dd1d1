"""Reusable DataFrame operators of the warehouse."""

from mercadia.operators.dedup import first_per_key
from mercadia.operators.keys import with_dense_key
from mercadia.operators.shares import share_of_total
from mercadia.operators.relational import broadcast_if_small, count_orphans, insert_if_absent, orphan_rows, top_k, update_rows

__all__ = [
    "first_per_key",
    "with_dense_key",
    "share_of_total",
    "count_orphans",
    "orphan_rows",
    "insert_if_absent",
    "top_k",
    "broadcast_if_small",
    "update_rows",
]
