import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from galewatch.llm.mixing import (
    MixSettings,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.comparing import assert_same_rows
from tests.event_log import collect_executed_nodes
from tests.llm.making import (
    as_if_large,
    make_corpus,
    make_edge_case_documents,
    generate_words,
    split_words,
)

WEIGHTS = round_robin_weights((5, 2, 1))


def mixed_corpus(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(400)))) for n in range(900)
    ] + make_edge_case_documents()
    sources = rng.choices(
        ["hot", "Zed", "src10", "src2", "é", "", None],
        [9, 1, 3, 3, 2, 1, 2],
        k=len(rows),
    )
    rows += [(7, "one row many times")] * 200 + [(8, None)]
    return make_corpus(spark, rows, [*sources, *["copies"] * 200, "blank"])


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * budget_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_sources_meet_targets_using_full_epochs_first(spark):
    docs = mixed_corpus(spark)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in docs.collect():
        sizes[row.source] += len(split_words(row.text))
    for row in plan_mix(docs, WEIGHTS).collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == docs.count()
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.repeats for row in rows) <= min(
            2, min(row.repeats for row in rows) + 1
        )


def test_plan_is_deterministic_regardless_of_partitioning(spark):
    docs = mixed_corpus(spark)
    plan = plan_mix(docs, WEIGHTS).toArrow()
    with as_if_large(spark):
        assert_same_rows(plan_mix(docs.repartition(5), WEIGHTS), plan)


def test_mix_matches_plan_and_uses_no_python_udfs(spark, tmp_path):
    docs = mixed_corpus(spark)
    mix = mix_sources(docs, WEIGHTS)
    planned_counts = Counter(
        (row.doc_id, row.size)
        for row in plan_mix(docs, WEIGHTS).collect()
        for _ in range(row.repeats)
    )
    assert mix.columns == docs.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mix.collect())
        == planned_counts
    )
    nodes = collect_executed_nodes(spark, tmp_path, lambda: mix_sources(docs, WEIGHTS))
    assert nodes and not [
        node for node in nodes if re.search("Python|Arrow|Pandas", node.text)
    ]


def test_sampling_is_weighted_by_quality(spark):
    docs = make_corpus(
        spark, [(n, "a b") for n in range(6000)], ["web"] * 5999 + ["unwanted"]
    )
    quality = F.array(F.lit(1.0), F.lit(4.0), F.lit(None))[
        (F.col("doc_id") % 3).cast("int")
    ]
    plan = plan_mix(
        docs, weights_by_name({"web": 1}), quality, MixSettings(budget=0.2)
    ).collect()
    drop_rates = [
        sum(row.repeats == 0 for row in plan if row.doc_id % 3 == group) / 2000
        for group in range(3)
    ]
    assert (
        drop_rates[0] ** 4 == pytest.approx(drop_rates[1], abs=0.06)
        and drop_rates[2] == 1
    )
    assert sum(row.taken for row in plan) == 2400


def test_empty_tables(spark):
    assert (
        plan_mix(make_corpus(spark, []), WEIGHTS).isEmpty()
        and mix_sources(make_corpus(spark, []), WEIGHTS).isEmpty()
    )
    assert plan_mix(make_corpus(spark, [(1, None)]), WEIGHTS).collect() == [
        (1, 0, 0, 0.0, 0, 0, None)
    ]
