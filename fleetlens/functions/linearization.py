"""C3 linearization, the algorithm behind Python's method resolution order (MRO)."""

import sys
from collections import Counter, deque
from collections.abc import Iterable
from graphlib import CycleError, TopologicalSorter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _merge(sequences: Iterable[list[str]]) -> list[str] | None:
    """Run the C3 merge: repeatedly take the first head not in any tail; ``None`` on a conflict."""
    queues = [deque(sequence) for sequence in sequences]
    tail_counts = Counter(name for queue in queues for name in list(queue)[1:])
    merged = []
    while queues := [queue for queue in queues if queue]:
        head = next((queue[0] for queue in queues if not tail_counts[queue[0]]), None)
        if head is None:
            return None
        merged.append(head)
        for queue in queues:
            if queue[0] == head:
                queue.popleft()
                if queue:
                    tail_counts[queue[0]] -= 1
    return merged


def _linearize(
    name: str, bases_by_class: dict[str, list], mro_cache: dict
) -> list[str] | None:
    """Compute a class's MRO, visiting ancestors in topological order and skipping cached ones."""
    uncached = {
        cls: bases for cls, bases in bases_by_class.items() if cls not in mro_cache
    }
    try:
        topological_order = list(TopologicalSorter(uncached).static_order())
    except CycleError:
        return None
    for cls in filter(uncached.__contains__, topological_order):
        base_mros = [mro_cache.get(base) for base in uncached[cls]]
        ancestors = None if None in base_mros else _merge([*base_mros, uncached[cls]])
        mro_cache[cls] = None if ancestors is None else [cls, *ancestors]
    return mro_cache[name]


def linearization(job_class: Column, lineage: Column) -> Column:
    """Return a class's MRO, or null if it has no valid one.

    ``lineage`` lists the class and its known ancestors as structs of ``name`` and ``bases``.
    """

    @pandas_udf("array<string>")
    def linearize_batch(names: pd.Series, lineages: pd.Series) -> pd.Series:
        mro_cache = {}
        graphs = ({cls["name"]: list(cls["bases"]) for cls in row} for row in lineages)
        mros = [
            _linearize(name, graph, mro_cache) for name, graph in zip(names, graphs)
        ]
        return pd.Series(mros, dtype=object)

    return linearize_batch(job_class, lineage)
