"""Reusable table operators: newest version per key, merges, change feeds."""

from strata.operators.dedup import keep_greatest, newest_per_key
from strata.operators.merge import keyed_merge, merge_scd1, null_safe_join_condition

__all__ = [
    "keep_greatest",
    "keyed_merge",
    "merge_scd1",
    "newest_per_key",
    "null_safe_join_condition",
]
