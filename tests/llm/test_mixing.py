import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import collect_by_id, get_shuffled_columns, table, words
from vecferry.llm import queries, tables
from vecferry.llm.mixing import mix_sources, replicate_by_epoch, compute_source_targets
from vecferry.llm.recipes import cyclic_weights, mixed_documents, read_table

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long, quality double"


def make_weights_df(spark, weights):
    return table(spark, weights.items(), "source string, weight double")


def compute_capped_targets(sizes, weights, share=1.0):
    """Compute per-source targets, redistributing the excess until no source exceeds its cap."""
    targets, budget = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        rate = budget / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(rate * weights[source], 3 * sizes[source])
            for source in uncapped
        }
        capped = {
            source for source in uncapped if rate * weights[source] > 3 * sizes[source]
        }
        budget -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return targets


def assert_meets_targets(rows, weights):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_capped_targets(sizes, weights)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert not row.size or row.copies - row.target // row.source_size in (0, 1)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(r.size for r in rows if r.source == source) / 2
        )


@pytest.mark.parametrize("share", [0.1, 1.0, 2.5, 9.0])
def test_redistributes_excess_from_capped_sources(spark, share):
    rng = random.Random(1)
    sizes = {f"s{i}": rng.choice([0, 10, 10, 300, 5000]) for i in range(20)} | {
        None: 40
    }
    weights = {source: rng.choice([1, 2, 3]) for source in sizes} | {
        "s0": 0,
        "s1": None,
    }
    del weights["s2"]
    sized_docs = table(
        spark,
        [(0, source, size, 1) for source, size in sizes.items()],
        SIZED_DOCS_SCHEMA,
    )
    targets_df = compute_source_targets(
        sized_docs, make_weights_df(spark, weights | {"absent": 5}), share=share
    )
    targets = dict(targets_df.select("source", "target").collect())
    assert targets == pytest.approx(compute_capped_targets(sizes, weights, share))


def test_many_sources_avoid_single_partition_shuffle(spark, configure, written, capsys):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    sources = [*sorted(f"{rng.choice('aZé🧭')}{i}" for i in range(5000)), None]
    sizes = {source: int(rng.paretovariate(0.7)) for source in sources}
    sized_docs = table(
        spark,
        [(0, source, size, 1) for source, size in sizes.items()],
        SIZED_DOCS_SCHEMA,
    )
    targets_df = compute_source_targets(sized_docs, cyclic_weights(sized_docs))
    expected = compute_capped_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sources)}
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )
    for df in (*written, targets_df):
        df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_mix_takes_full_epochs_first_and_is_deterministic(spark):
    rng = random.Random(2)
    sources = ["hot"] * 12 + ["mid"] * 4 + ["tiny", None]
    rows = [
        (i, rng.choice(sources), rng.randint(0, 90), rng.random()) for i in range(600)
    ]
    rows += [(None, "hot", 5, None), *[(1, "mid", 7, 0.0)] * 3]
    rows += [(2, "void", None, 1), (3, None, -1, 1)]
    weights = {"hot": 1, "mid": 2, "tiny": 3, None: 0.5, "void": 1}
    sized_docs = table(spark, rows, SIZED_DOCS_SCHEMA)
    first_run, second_run = (
        mix_sources(df, make_weights_df(spark, weights)).collect()
        for df in (sized_docs, sized_docs.repartition(5))
    )
    assert len(first_run) == len(rows) and Counter(first_run) == Counter(second_run)
    assert_meets_targets(first_run, weights)


def test_sampling_is_weighted_by_quality(spark):
    sized_docs = table(
        spark, [(i, "s", 1, 1 + 3 * (i % 2)) for i in range(20_000)], SIZED_DOCS_SCHEMA
    )
    mix = mix_sources(sized_docs, make_weights_df(spark, {"s": 1}), share=0.05).where(
        "copies = 1"
    )
    sample_counts = Counter(row.doc_id % 2 for row in mix.collect())
    assert (
        sample_counts.total() == 1000
        and 3.2 < sample_counts[1] / sample_counts[0] < 4.6
    )


def test_empty_input(spark):
    assert (
        mix_sources(
            table(spark, [], SIZED_DOCS_SCHEMA), make_weights_df(spark, {})
        ).collect()
        == []
    )


def test_source_mix_end_to_end(spark, data_dir, written, capsys):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    actual = collect_by_id(queries.source_mix(spark, data_dir))
    assert {i: row.size for i, row in actual.items()} == {
        d.doc_id: len(words(d.text)) for d in docs
    }
    sources = sorted({doc.source for doc in docs})
    assert_meets_targets(
        actual.values(), {source: i % 3 + 1 for i, source in enumerate(sources)}
    )
    for df in written:
        df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_replicates_rows_by_copy_count(spark):
    choice = random.Random(0).choice
    sources = ["a", "b", "unlisted", None]
    qualities = [None, 0.0, 0.0, 0.5, 2.0]
    rows = [
        (i, choice(sources), choice(range(1, 10)), choice(qualities))
        for i in range(400)
    ]
    sized_docs = table(spark, [*rows, (None, "a", 1, None), rows[0]], SIZED_DOCS_SCHEMA)
    mix = mix_sources(
        sized_docs, make_weights_df(spark, {"a": 0.9, "b": 2.0, None: 1.1}), seed=7
    )
    replicated_df = replicate_by_epoch(
        sized_docs.withColumnRenamed("draw", "epoch"), mix, seed=7
    )
    assert replicated_df.columns == [*sized_docs.drop("draw").columns, "epoch"]
    expected = Counter(
        (row.doc_id, n + 1) for row in mix.collect() for n in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.epoch) for row in replicated_df.collect()) == expected
    )


def test_mixed_documents_does_not_shuffle_text(spark, data_dir, configure, monkeypatch):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", labels.count())
    mixed_df = mixed_documents(docs, labels)
    mix_by_id = collect_by_id(queries.source_mix(spark, data_dir))
    assert get_shuffled_columns([mixed_df]) == set()
    expected = [
        (*doc, n + 1)
        for doc in docs.collect()
        for n in range(mix_by_id[doc.doc_id].copies)
    ]
    assert Counter(map(tuple, mixed_df.collect())) == Counter(expected)
