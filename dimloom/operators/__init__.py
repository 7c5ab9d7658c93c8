"""DataFrame operators: deduplication, joins, intervals, validation and audit."""

from dimloom.operators.dedup import dedup_by_grain, dedup_by_key, default_order, keep_first
from dimloom.operators.joins import (
    broadcast_checked,
    broadcast_left,
    broadcast_right,
    hot_keys,
    join_composite_key,
    join_enrich,
    join_grid,
    join_hash_expression,
    join_salted,
    lookup_surrogate,
)
from dimloom.operators.asof import attach_latest_in_effect, join_asof_latest, latest_in_effect
from dimloom.operators.intervals import interval_islands, overlapping_pairs
from dimloom.operators.quality import tag_first_failure
from dimloom.operators.audit import audit_row_counts

__all__ = [
    "dedup_by_grain",
    "dedup_by_key",
    "default_order",
    "keep_first",
    "broadcast_checked",
    "broadcast_left",
    "broadcast_right",
    "hot_keys",
    "join_composite_key",
    "join_enrich",
    "join_grid",
    "join_hash_expression",
    "join_salted",
    "lookup_surrogate",
    "attach_latest_in_effect",
    "join_asof_latest",
    "latest_in_effect",
    "interval_islands",
    "overlapping_pairs",
    "tag_first_failure",
    "audit_row_counts",
]
