"""Generic table operators; each takes and returns DataFrames and names columns by argument."""

from crease.operators.checks import duplicate_keys, null_counts, require_empty, width_violations
from crease.operators.keys import (
    build_dimension,
    dense_ids,
    distinct_names,
    new_members,
    resolve_names,
    smallest_spelling,
    sync_dimension,
)
from crease.operators.ranking import top_k
from crease.operators.repair import keep_latest, repair_shift, shift_depth, stops_repair

__all__ = [
    "build_dimension",
    "dense_ids",
    "distinct_names",
    "duplicate_keys",
    "keep_latest",
    "new_members",
    "null_counts",
    "repair_shift",
    "require_empty",
    "resolve_names",
    "shift_depth",
    "smallest_spelling",
    "stops_repair",
    "sync_dimension",
    "top_k",
    "width_violations",
]
