"""Derive load order and cutover groups from foreign keys.

Each iteration compresses paths or contracts the graph, so a chain of n edges takes about log(n)
iterations instead of n. The exception is ``load_waves`` on a deep, highly connected graph that does
not fit in one task's chunk: it needs an iteration each time the longest path crosses a chunk
boundary. Every iteration is materialized to shared storage. Joins use ``lookup`` because a parent
with many children can skew the join key.
"""

from tableferry.operators.dependencies.groups import cutover_groups
from tableferry.operators.dependencies.hierarchy import (
    parent_first_layers,
    with_ancestors,
)
from tableferry.operators.dependencies.waves import load_waves

__all__ = ["cutover_groups", "load_waves", "parent_first_layers", "with_ancestors"]
