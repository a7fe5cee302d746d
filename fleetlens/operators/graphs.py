"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to a table, which keeps query plans small and limits recomputation
after an executor failure to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from fleetlens.operators.joins import skew_join
from fleetlens.sources.scratch import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every reachable ``target``.

    Paths have at least one edge, and cycles are allowed. Once all distances up to *n* are known,
    any longer shortest path has a prefix of length exactly *n*. Extending only those prefixes
    doubles the search depth in each iteration.
    """
    paths = materialize(
        edges.select("source", "target", lit(1).alias("distance")).distinct()
    )
    depth = 1
    while not (frontier := paths.filter(col("distance") == depth)).isEmpty():
        prefixes = frontier.select("source", col("target").alias("via"))
        suffixes = paths.withColumnRenamed("source", "via")
        extended = skew_join(prefixes, suffixes, ["via"]).select(
            "source", "target", (col("distance") + depth).alias("distance")
        )
        min_distance = F.min("distance").alias("distance")
        paths = materialize(
            paths.unionByName(extended).groupBy("source", "target").agg(min_distance)
        )
        depth *= 2
    return paths


def connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges connect ``node`` and ``other`` within each ``group_keys`` group. Roots have no row of
    their own. The large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), are applied alternately as aggregations and joins, so no task has
    to hold all neighbors of a high-degree node.
    """
    links = edges.filter(col("node") != col("other")).select(
        *group_keys,
        greatest("node", "other").alias("node"),
        least("node", "other").alias("root"),
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links, group_keys):
        links = materialize(_small_star(_large_star(links, group_keys), group_keys))
    return links


def _min_neighbors(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return links.groupBy(*group_keys, "node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Replace each link's smaller endpoint with the smallest node it links to, if any."""
    root_min_neighbors = _min_neighbors(links, group_keys).withColumnRenamed(
        "node", "root"
    )
    joined = skew_join(links, root_min_neighbors, [*group_keys, "root"], "left")
    return joined.select(
        *group_keys, "node", coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of those neighbors."""
    joined = skew_join(links, _min_neighbors(links, group_keys), [*group_keys, "node"])
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        *group_keys, child.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.select(
        *group_keys, posexplode(array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy(*group_keys, "end").agg(
        F.max("is_upper").alias("upper"), count("*").alias("links")
    )
    return degrees.filter("upper = 1 AND links > 1").isEmpty()
