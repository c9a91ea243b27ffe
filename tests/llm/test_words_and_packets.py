import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, words
from vecferry.llm import tables
from vecferry.llm.packets import pack, unpack
from vecferry.llm.words import Words, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\t\x00🧭", max_size=90), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_arrow_tokenization_matches_regex(texts):
    tokenized = Words(pa.array(["skipped", *texts])[1:])
    expected = [words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.spaced()[0].decode() == "".join(f"{word} " for word in all_words)
    assert (
        len(set(zip(all_words, tokenized.hashes())))
        == len(set(all_words))
        == len(set(tokenized.hashes()))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_removes_only_masked_words(texts):
    all_words = [word for text in texts for word in words(text)]
    filtered_texts = Words(pa.array(texts, pa.string())).without(
        np.array(["a" in w for w in all_words], bool)
    )
    for text, filtered_text in zip(texts, filtered_texts.to_pylist()):
        assert words(filtered_text.decode()) == [
            word for word in words(text) if "a" not in word
        ]


def test_distinct_words_have_distinct_hashes():
    variants = {"a" * n + "b" + "a" * m for n in range(80) for m in range(20)}
    variants |= {"a" + "\0" * n for n in range(80)}
    variants |= {
        "a" * 8 + chr(code) + "\0" * n for code in range(33, 127) for n in range(7)
    }
    assert len(set(Words(pa.array([" ".join(variants)])).hashes())) == len(variants)


def test_spark_tokenization_matches_regex(spark):
    result_df = (
        make_documents_df(spark, EDGE_CASE_TEXTS)
        .sort("doc_id")
        .select(split_words("text"))
    )
    assert [row[0] for row in result_df.collect()] == list(map(words, EDGE_CASE_TEXTS))


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.binary())
def test_pack_unpack_round_trip(numbers, data):
    arrays = (
        np.array(numbers, np.int64),
        np.frombuffer(data, np.uint8),
        np.float32([0.5]),
    )
    for expected, actual in zip(arrays, unpack(pack(*arrays)), strict=True):
        assert expected.dtype == actual.dtype and np.array_equal(expected, actual)


def test_join_skips_broadcast_above_row_limit(spark, configure, monkeypatch, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 2)
    for n_rejected in (2, 3):
        rejected_df = make_documents_df(spark, "x" * n_rejected)
        filtered_df = tables.exclude_documents(
            make_documents_df(spark, "abcd"), rejected_df
        )
        assert filtered_df.count() == 4 - n_rejected
        filtered_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == (n_rejected == 2)
