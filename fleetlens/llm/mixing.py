"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

Text is only read to count words. All other work runs on a table of ids and sizes and produces a
sampling plan with one row per source, from which each document's copy count is derived. Windows
run over per-source aggregates or a few hundred documents of a source, so neither a large source nor
the list of all sources has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    log2,
    rint,
    struct,
    try_divide,
    when,
)

from fleetlens.llm.sampling import uniform
from fleetlens.llm.words import word_count
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.ordering import Ordering, with_running_aggregates
from fleetlens.sources.scratch import materialize

_RANK_BUCKETS = 64
_MAX_REFINEMENTS = 8
_MAX_ROWS_TO_SORT = 256
_STEPS_PER_DOUBLING = 16


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, by code point, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    by_name = Ordering([], ["unnamed", "source"])
    numbered = with_running_aggregates(sources, by_name, sums={"place": lit(1)})
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    weight = lit([float(value) for value in cycle])[cycle_index]
    return numbered.select("source", weight.alias("weight"))


def _join_source_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join a per-source summary to ``df``, using a null-safe match on ``source``."""
    summary = summary.withColumnRenamed("source", "summarized")
    join_condition = col("source").eqNullSafe(col("summarized"))
    return df.join(summary, join_condition, "left").drop("summarized")


def _compute_water_fill_levels(capacities: DataFrame) -> DataFrame:
    """Find each source's ``level`` at which ``least(room, level * weight)`` sums to ``amount``.

    Rows reach their capacity in order of ``room / weight``. Assuming that only a given prefix is
    saturated yields a lower bound on the level, exact for the right prefix, so take the maximum.
    """
    source_window = Window.partitionBy("source")
    fill_window = source_window.orderBy(try_divide("room", "weight"))
    prior_capacity = F.sum("room").over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("room")
    prior_weight = F.sum("weight").over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("weight")
    remaining_weight = greatest(
        F.sum("weight").over(source_window) - prior_weight, col("weight")
    )
    candidates = capacities.withColumn(
        "level", try_divide(col("amount") - prior_capacity, remaining_weight)
    )
    return candidates.groupBy("source").agg(F.max("level").alias("level"))


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Return the words per unit of weight after redistributing the excess of capped sources.

    Each iteration is one aggregation over the sources and one Newton step, so few are needed.
    """
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = col("room") <= level * col("weight")
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("room")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return level
        level = max(level, (share * total_words - capped_words) / uncapped_weight)
        prev_capped_count = capped_count


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, full copies (``whole``) and words to sample (``rest``)."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = when(_is_finite_positive(col("weight")), col("weight")).otherwise(0.0)
    capacity = when(weight > 0, col("source_size") * max_copies).otherwise(0)
    weighted = _join_source_summary(sources, weights).withColumns(
        {"weight": weight, "room": capacity}
    )
    sources = materialize(weighted)
    target = least("room", _solve_words_per_weight(sources, share) * col("weight"))
    full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = target - full_copies * col("source_size")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        full_copies.alias("whole"),
        remainder.alias("rest"),
    )


def _is_finite_positive(value: Column) -> Column:
    return (value > 0) & (value < float("inf"))


def _add_sampling_rank(df: DataFrame) -> DataFrame:
    """Add the inclusion probability (``chance``) and ``rank`` (random odds / inclusion odds)."""
    probability = least(coalesce(col("level") * col("priority"), lit(0.0)), lit(1.0))
    odds = try_divide(col("draw") * (1 - probability), (1 - col("draw")) * probability)
    rank = when(probability > 0, struct(odds.alias("odds"), "draw"))
    return df.withColumns({"chance": probability, "rank": rank})


def _narrow_rank_range(candidates: DataFrame, resolution: int) -> DataFrame:
    """Keep the rank bucket that exhausts each source's word budget (``wanted``).

    The budget is reduced by the words in earlier buckets. Documents with inclusion probability 1
    all have odds 0, so they are bucketed separately by their random number.
    """
    odds = col("rank.odds")
    position = when(odds == 0, col("rank.draw") - 1).otherwise(1 - 1 / (1 + odds))
    bucketed = candidates.withColumn("slice", floor(position * resolution))
    bucket_totals = bucketed.groupBy("source", "wanted", "slice").agg(
        F.sum("size").alias("words")
    )
    prior_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("words")
    eligible = bucket_totals.withColumn("wanted", col("wanted") - prior_words).filter(
        "wanted > 0"
    )
    cutoff_aggs = F.max("slice").alias("border"), F.min("wanted").alias("wanted")
    cutoffs = broadcast_if_small(
        materialize(eligible.groupBy("source").agg(*cutoff_aggs))
    )
    return (
        _join_source_summary(bucketed.drop("wanted"), cutoffs)
        .filter("slice = border")
        .select(candidates.columns)
    )


def _find_cutoff_ranks(candidates: DataFrame) -> DataFrame:
    """Find the rank that exhausts each source's ``wanted`` words, and whether to include it."""
    for refinement in range(1, _MAX_REFINEMENTS + 1):
        candidates = materialize(
            _narrow_rank_range(candidates, _RANK_BUCKETS**refinement)
        )
        if (
            candidates.groupBy("source")
            .count()
            .filter(col("count") > _MAX_ROWS_TO_SORT)
            .isEmpty()
        ):
            break
    rank_totals = candidates.groupBy("source", "wanted", "rank").agg(
        F.sum("size").alias("words")
    )
    prior_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("rank")
    ) - col("words")
    eligible = rank_totals.withColumn("wanted", col("wanted") - prior_words).filter(
        "wanted > 0"
    )
    cutoff = struct("rank", (col("wanted") >= col("words") / 2).alias("is_drawn"))
    return eligible.groupBy("source").agg(F.max(cutoff).alias("last"))


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each source's target, full copies, probability scale and cutoff rank (``last``)."""
    targets = _compute_source_targets(doc_sizes, weights, share, max_copies)
    eligible = doc_sizes.filter("size > 0 AND priority > 0")
    priority_totals = eligible.groupBy("source", "priority").agg(
        F.sum("size").alias("room")
    )
    capacities = _join_source_summary(priority_totals, targets).selectExpr(
        "source", "room", "room * priority AS weight", "rest AS amount"
    )
    targets = materialize(
        _join_source_summary(targets, _compute_water_fill_levels(capacities))
    )
    ranked = _add_sampling_rank(
        _join_source_summary(eligible, broadcast_if_small(targets))
    ).filter("chance > 0")
    candidates = ranked.selectExpr("source", "size", "rank", "rest AS wanted")
    return materialize(_join_source_summary(targets, _find_cutoff_ranks(candidates)))


def _add_copy_counts(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = expr("rank < last.rank OR rank = last.rank AND last.is_drawn")
    copies = col("whole") + when(is_sampled, 1).otherwise(0)
    ranked = _add_sampling_rank(
        _join_source_summary(doc_sizes, broadcast_if_small(plan))
    )
    return ranked.withColumn("copies", copies.cast("int"))


def _prepare_sampling_inputs(
    docs: DataFrame, priority: Column | None, seed: int, *extra_cols: Column
) -> DataFrame:
    """Select the columns needed for sampling, with priorities quantized to steps of 4%."""
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count(col("text")).alias("size"),
        lit(priority).cast("double").alias("priority"),
        uniform(seed).alias("draw"),
        *extra_cols,
    )
    raw_priority = log1p("size") if priority is None else col("priority")
    steps = rint(
        log2(when(_is_finite_positive(raw_priority), raw_priority))
        * _STEPS_PER_DOUBLING
    )
    return doc_sizes.withColumn("priority", F.pow(2.0, steps / _STEPS_PER_DOUBLING))


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    *,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, ``chance``, ``copies`` and source ``target``.

    The mix contains ``share`` times the words in ``docs``, split across sources by ``weights``
    (``source``, ``weight``). Targets are capped at ``max_copies`` times the source size, and the
    excess is redistributed to other sources. Every document gets as many copies as its entire
    source fits into the target. The remainder is sampled to a fixed word budget, which is met to
    within half a document. The inclusion probability (``chance``) is proportional to ``priority``,
    capped at 1. Priority defaults to the logarithm of the size, so stubs are sampled less often
    than full texts. The result is deterministic for a given seed.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null
    and empty texts have size 0. Documents without a positive priority get only the full copies.
    Duplicate rows are counted separately, and rows with equal or null ids share a random number.
    Other columns are ignored.
    """
    doc_sizes = materialize(_prepare_sampling_inputs(docs, priority, seed))
    allocated = _add_copy_counts(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, share, max_copies)
    )
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "chance", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    *,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, with all its columns, by its copy count from ``allocate_copies``."""
    plan = _build_sampling_plan(
        materialize(_prepare_sampling_inputs(docs, priority, seed)),
        weights,
        share,
        max_copies,
    )
    allocated = _add_copy_counts(
        _prepare_sampling_inputs(docs, priority, seed, struct("*").alias("row")), plan
    )
    return allocated.select(inline(array_repeat("row", "copies")))
