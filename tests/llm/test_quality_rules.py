import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    get_shuffled_columns,
    table,
    words,
)
from vecferry.llm import queries, tables
from vecferry.llm.quality_rules import (
    Rule,
    apply_quality_rules,
    max_certifiable_failures,
    calibrate_slacks,
    keep_good_documents,
)
from vecferry.llm.recipes import read_table

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
BASELINE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_baseline_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    ]


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a\na\n \n \na \na\r\n#<é>", prose(0, 49), prose(0, 50)]
    texts += ["".join(rng.choices("ab#   \n", k=n)) for n in range(0, 400, 7)]
    docs_df = table(spark, [(i, text, None) for i, text in enumerate(texts)], DOCS)
    verdicts = collect_by_id(apply_quality_rules(docs_df, table(spark, [], LABELS)))
    for i, text in enumerate(texts):
        assert [
            verdicts[i][column] for column in BASELINE_COLUMNS
        ] == compute_baseline_signals(text)
        assert verdicts[i].slack is None and verdicts[i].kept != verdicts[i].base_failed


def test_thresholds_are_calibrated_per_stratum(spark):
    def make_docs(first_id, n, lang, transform=str):
        return [(first_id + i, transform(prose(first_id + i)), lang) for i in range(n)]

    def add_asterisks(text):
        return text.replace(" ", "*** ")

    good_docs = (
        make_docs(0, 120, "en")
        + make_docs(200, 120, None, str.upper)
        + make_docs(400, 5, "rare")
    )
    bad_docs = make_docs(500, 20, "en", str.upper) + make_docs(
        600, 20, None, add_asterisks
    )
    labels = [(doc[0], 1) for doc in good_docs] * 2 + [
        (doc[0], 0) for doc in bad_docs[::2]
    ]
    edge_case_docs = [
        *make_docs(700, 1, "rare", add_asterisks),
        (None, prose(1), "en"),
        good_docs[0],
    ]
    docs_df = table(spark, good_docs + bad_docs + edge_case_docs, DOCS)
    labels += [(None, 1), (1, None)]
    verdicts = apply_quality_rules(docs_df, table(spark, labels, LABELS)).collect()
    assert len(verdicts) == len(good_docs + bad_docs + edge_case_docs)
    assert {row.doc_id for row in verdicts if not row.kept} == {
        doc[0] for doc in bad_docs
    }
    assert next(row for row in verdicts if row.doc_id == 500).failed_rules == [
        "capitals"
    ]
    filtered_df = keep_good_documents(
        docs_df, table(spark, labels, "doc_id int, quality int")
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        good_docs + edge_case_docs
    )


def test_duplicate_ids_in_documents_and_labels_count_once(spark):
    # Without deduplication, joining the two tables would produce 4e10 rows.
    ids_df = spark.range(200_000).selectExpr("least(id, 99) AS doc_id")
    signals_df = ids_df.selectExpr(
        "doc_id", "'en' AS stratum", "0 AS part", "1 AS whole"
    )
    labels_df = ids_df.selectExpr("doc_id", "1 AS quality")
    [calibration] = calibrate_slacks(
        signals_df, labels_df, [Rule("r", "part", "whole", 1)], 0.1, 0.95
    ).collect()
    assert (calibration.n_good, calibration.slack) == (100, 1)


def test_filter_matches_verdicts_without_shuffling_text(
    spark, data_dir, written, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 10)
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    filtered_df = keep_good_documents(docs_df, labels_df)
    shuffled_columns = get_shuffled_columns([*written, filtered_df])
    assert "doc_id" in shuffled_columns and shuffled_columns.isdisjoint({"text", "row"})
    verdicts = collect_by_id(apply_quality_rules(docs_df, labels_df))
    assert collect_by_id(filtered_df) == {
        i: doc for i, doc in collect_by_id(docs_df).items() if verdicts[i].kept
    }


def test_binomial_bounds_are_exact(spark):
    rate = Fraction(1, 20)
    alpha = Fraction(1, 80)
    sample_sizes = [0, 1, 85, 86, 300, 2500]
    expected = {}
    for n in sample_sizes:
        pmf = (
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            for k in range(n // 10 + 1)
        )
        if certifiable_counts := [
            k for k, tail in enumerate(accumulate(pmf)) if tail <= alpha
        ]:
            expected[n] = certifiable_counts[-1]
    trials_df = table(spark, [(n,) for n in sample_sizes * 2], "n long")
    assert (
        dict(max_certifiable_failures(trials_df, float(rate), float(alpha)).collect())
        == expected
    )


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    # Scores of good documents are uniform up to 1000, so each threshold's true rejection rate is known.
    rng = random.Random(0)
    rows = [
        (i, i % 15, rng.randrange(300 * (i % 4 > 0), 1000), 100) for i in range(120_000)
    ]
    signals_df = table(spark, rows, "doc_id long, stratum int, part long, whole long")
    labels_df = table(spark, [(row[0], int(row[0] % 4 == 0)) for row in rows], LABELS)
    slacks = calibrate_slacks(
        signals_df, labels_df, [Rule("r", "part", "whole", 1)], 0.1, 0.95
    ).collect()
    assert len(slacks) == 15 and all(0.05 < 1 - row.slack / 10 <= 0.1 for row in slacks)


def test_empty_input_returns_no_rows(spark):
    for operator in (apply_quality_rules, keep_good_documents):
        assert (
            operator(table(spark, [], DOCS), table(spark, [], LABELS)).collect() == []
        )


def test_quality_verdicts_query_end_to_end(spark, data_dir, written, capsys):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    verdicts = collect_by_id(verdicts_df)
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        assert [
            verdicts[doc.doc_id][column] for column in BASELINE_COLUMNS
        ] == compute_baseline_signals(doc.text)
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").collect()
    )
    good_docs = [
        verdicts[label.doc_id]
        for label in labels
        if not verdicts[label.doc_id].base_failed
    ]
    assert sum(not row.kept for row in good_docs) <= 0.05 * len(good_docs)
    for df in (*written, verdicts_df):
        df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
