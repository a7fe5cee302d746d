import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from fleetlens.llm.jobs import source_mix
from fleetlens.llm.mixing import allocate_copies, cyclic_weights, mix_sources
from tests.llm.corpora import with_extra_columns


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def compute_expected_targets(sizes: dict, budget_ratio: float = 1.5) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (budget_ratio * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(rows) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 2
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1 + 1e-9
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def test_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(0)
    names = ["Z", "a", "b", "é", "", "￿", "\U0001f600", None]
    sources = rng.choices(names, [30, 1, 9, 3, 2, 5, 9, 4], k=900)
    rows = [
        (n, source, "w\t" * int(rng.lognormvariate(3, 1)))
        for n, source in enumerate(sources)
    ]
    rows += [
        (900, "a", None),
        (901, "silent", ""),
        (902, "b", "w " * 30_000),
        (None, "Z", "w w"),
    ]
    docs = with_extra_columns(
        create_corpus_df(spark, rows),
        "size",
        "target",
        "weight",
        "rank",
        "copies",
        "row",
    )
    weights = cyclic_weights(docs, [5, 2, 1])
    allocated = allocate_copies(docs, weights, 1.5).collect()
    assert len(allocated) == len(rows)
    assert_meets_targets(allocated)
    mixed_df = mix_sources(docs.repartition(5), weights, 1.5)
    assert mixed_df.columns == docs.columns
    copies = Counter({row.doc_id: row.copies for row in allocated})
    assert Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == copies


def test_many_sources_meet_targets_without_single_partition_shuffle(
    spark, configure, plan_of
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(9000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, NULL, concat('site', id % 2000)) AS source",
        "repeat('w ', int(1 + id % 2000 % 97)) AS text",
    )
    weights = cyclic_weights(docs, [5, 2, 1])
    assert "SinglePartition" not in plan_of(weights)
    assert_meets_targets(allocate_copies(docs, weights, 1.5).collect())


def test_sampling_probability_is_proportional_to_priority_and_capped_at_one(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "'w' AS text"
    )
    priority = lit([1.0, 4.0, 1024.0, 0.0, None])[col("doc_id") % 5]
    allocated = allocate_copies(
        docs, create_weights_df(spark, s=1.0), 0.35, priority=priority
    )
    priority_stats = allocated.groupBy(col("doc_id") % 5).agg(
        avg("chance"), F.sum("copies")
    )
    _, probabilities, copies = zip(*sorted(priority_stats.collect()))
    assert probabilities == pytest.approx([0.15, 0.6, 1, 0, 0])
    assert sum(copies) == 10_500 and copies[2:] == (6000, 0, 0)
    assert copies[0] == pytest.approx(900, abs=90)


def test_unweighted_sources_get_no_copies_and_weighted_sources_are_capped(spark):
    docs = create_corpus_df(
        spark, [(1, "a", "x y")] * 2 + [(2, "b", "x"), (3, "c", "x"), (4, "d", "x")]
    )
    allocated = allocate_copies(
        docs, create_weights_df(spark, a=1.0, b=0.0, c=float("nan")), 10, 3
    )
    expected = [(1, 12.0, 3), (1, 12.0, 3), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)]
    assert sorted(allocated.select("doc_id", "target", "copies").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    docs = create_corpus_df(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, [1])).count() == 0


def test_sample_corpus_meets_targets(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    assert_meets_targets(rows)
    assert all(row.taken == row.size * row.copies for row in rows)
