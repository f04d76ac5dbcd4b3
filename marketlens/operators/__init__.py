"""Generic DataFrame operators the KPI plans are built from.

Each keeps the semantics the KPIs rely on (null keys, empty groups, tie order)
in one place, so the plans stay declarative and Catalyst sees plain joins,
aggregates and sorts.
"""

from marketlens.operators.aggregates import distinct_values, over_all_rows
from marketlens.operators.joins import left_join
from marketlens.operators.ordering import preview, sort_by, top_k, top_k_per_group, with_position
from marketlens.operators.ranks import exact_median, order_statistics
from marketlens.operators.reshape import map_labels, unpivot

__all__ = [
    "distinct_values",
    "exact_median",
    "left_join",
    "map_labels",
    "order_statistics",
    "over_all_rows",
    "preview",
    "sort_by",
    "top_k",
    "top_k_per_group",
    "unpivot",
    "with_position",
]
