"""PII detection tests. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    table,
)
from vecferry.llm import pii, queries, tagger
from vecferry.llm.pii_augmentation import insert_synthetic_value
from vecferry.llm.pii_patterns import KINDS, find_pattern_spans
from vecferry.llm.spans import Span, summarize_spans

BASELINE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_baseline_spans(text):
    text = text if re.search("[0-9@]", text or "") else ""
    matches = (
        (kind, m)
        for kind, pattern in BASELINE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [(kind, *match.span()) for kind, match in matches if passes(kind, match[0])]


def assert_reports_baseline_spans(row, text):
    spans = [":".join(map(str, span)) for span in find_baseline_spans(text)]
    assert list(row[1:5]) == [
        sum(span.startswith(kind) for span in spans) for kind in BASELINE_PATTERNS
    ]
    assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert [span for span in row.spans.split(",") if span in spans] == spans


@pytest.fixture(scope="module")
def trained(spark):
    return pii.fit_tagger(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, *map(prose, range(100))])
    )


def test_linear_time_search_matches_baseline_regexes():
    rng = Random(0)
    fragments = [
        *"a_@@...  -+()0259é",
        "4111 1111 1111 1111",
        "1.2.3",
        "256",
        "00001",
        "+1 555 010",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=25))
        assert [span[:3] for span in find_pattern_spans(text)] == find_baseline_spans(
            text
        )
    assert [
        len(list(find_pattern_spans(digit * 9000 + ".1.1.1"))) for digit in "09"
    ] == [1, 0]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = tagger.Tagger(
        *(w.astype(np.float64) for w in tagger.init_tagger(4, 3, rng))
    )
    chars = rng.integers(4, size=(9, 5))
    tags = rng.integers(3, size=(9, 5))
    loss, gradients = tagger.loss_and_gradients(model, chars, tags)
    for name, weights, gradient in zip(model._fields, model, gradients):
        delta = 1e-8 * rng.standard_normal(weights.shape)
        perturbed_model = model._replace(**{name: weights + delta})
        perturbed_loss, _ = tagger.loss_and_gradients(perturbed_model, chars, tags)
        assert (perturbed_loss - loss) / (gradient * delta).sum() == pytest.approx(
            1, rel=1e-3
        )


def test_decode_returns_most_likely_path_and_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    model = tagger.init_tagger(4, 3, rng)._replace(
        transitions=rng.normal(0, 0.3, (3, 3))
    )
    chars = rng.integers(4, size=(4, 6))
    paths = list(product(range(3), repeat=4))
    for text, best_path in zip(chars.T, tagger.decode(model, chars).T):
        losses = [
            tagger.loss_and_gradients(model, text[:, None], np.c_[list(p)])[0]
            for p in paths
        ]
        assert paths[np.argmin(losses)] == tuple(best_path)
        assert np.exp(np.negative(losses)).sum() == pytest.approx(1, rel=1e-4)


def test_exact_match_accuracy_on_held_out_spans(trained):
    rng = Random("held out")
    cases = [
        insert_synthetic_value(prose(f"new{i}", 200), [], rng)[:2] for i in range(600)
    ]
    predictions = pii.predict_spans(trained, pa.array([text for text, _ in cases]))
    assert sum(
        predictions.get(i, []) == spans for i, (_, spans) in enumerate(cases)
    ) >= 0.95 * len(cases)


def test_span_crossing_window_boundary_is_not_split_or_duplicated(trained):
    value = "maria [at] example [dot] org"
    prefix = prose(5, 300)
    starts = range(pii.CORE_CHARS - 70, pii.CORE_CHARS + 40)
    texts = [f"{prefix[: start - 1]} {value} {prose(6)}" for start in starts]
    predictions = pii.predict_spans(trained, pa.array(texts))
    assert list(predictions.values()) == [
        [Span("email", s, s + len(value), False)] for s in starts
    ]


def test_tagger_supplements_regex_matches(spark, trained):
    text = "🧭 write to jo@example.org or call (202) 555-0143 about 4111111111111112 by 2024-05-06"
    rows = [*enumerate([text, *EDGE_CASE_TEXTS]), (None, text), (0, text)]
    scanned_df = pii.scan_personal_data(table(spark, rows), trained)
    texts_by_id = dict(rows)
    actual = scanned_df.collect()
    redacted = (
        "🧭 write to [EMAIL] or call [PHONE] about 4111111111111112 by 2024-05-06"
    )
    assert len(actual) == len(rows)
    assert all(
        row.redacted == (texts_by_id[row.doc_id] if row.doc_id else redacted)
        for row in actual
    )
    for row in summarize_spans(scanned_df, KINDS, ["rank", "start"]).collect():
        assert_reports_baseline_spans(row, texts_by_id[row.doc_id])


def test_tagger_learns_new_format_from_labeled_spans(spark):
    def make_example(seed):
        prefix = prose(seed, 20)
        value = "=".join(str(Random(seed + i).random())[3:6] for i in range(4))
        start = len(prefix) + 1
        return (
            seed,
            f"{prefix} {value} {prose(-seed)}",
            [("phone", start, start + len(value))],
        )

    schema = "doc_id long, text string, marked array<struct<kind string, start int, end int>>"
    model = pii.fit_tagger(
        table(spark, map(make_example, range(200)), schema), "marked", steps=150
    )
    _, text, (span,) = make_example(1000)
    assert pii.predict_spans(model, pa.array([text])) == {0: [Span(*span, False)]}


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        pii.scan_personal_data(empty_df, pii.fit_tagger(empty_df, steps=1)).collect()
        == []
    )


def test_personal_data_spans_end_to_end(spark, data_dir):
    actual = collect_by_id(queries.personal_data_spans(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        assert_reports_baseline_spans(actual[doc.doc_id], doc.text)
        assert re.search("[0-9@]", doc.text) or not actual[doc.doc_id].spans
