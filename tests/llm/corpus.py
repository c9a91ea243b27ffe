"""Small synthetic corpora for tests."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import functions as F

from vecferry.runtime.frames import create_local_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "words spans found kept root node size copies key_id route order count language level ids "
    "terms step stratum rejected_id sha1 payload labels draw answer quality_score row document "
    "place last epochs slack"
).split()

# Texts that every operator must handle: null, empty, blank, unusual whitespace, and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break \x00 \x1c 🧭🧭\tÉté\x0bété\r\n",
    "x" * 300_000,
    "again " * 30_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=120):
    """Generate text from random syllables, with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "sur",
        "ta",
        "vo",
        "pre",
        "di",
        "gon",
        "hu",
        "fa",
    ]
    lengths = rng.choices([1, 2, 3, 4], [3, 2, 3, 2], k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), words(text)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("?") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_shuffled_columns(dfs):
    """Return the names of all columns shuffled in the DataFrames' physical plans."""
    with redirect_stdout(StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans.getvalue())
    return set(re.findall(r"(\w+)#\d", " ".join(exchange_inputs)))
