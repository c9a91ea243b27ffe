"""Join pre-filtering that avoids shuffling wide rows when the other side is too large to broadcast.

A size-bounded Bloom filter is built from the other side's join keys and broadcast instead. Each
key sets four bits in a single 64-bit word, and only non-zero words are broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.functions.sql_text import quoted

# The filter has at most 2**22 words. The false positive rate is about 2% at 25 million keys and
# rises gradually beyond that. There are no false negatives.
_WORD_BITS = 22
_BITS_PER_KEY = 4


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows matching ``keys_df``, plus some false positives, without shuffling ``df``."""
    return _flag_possible_matches(df, keys_df).where("_suspect").select(df["*"])


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left anti join to ``keys_df``, scanning ``df`` twice but shuffling only possible matches."""
    flagged_df = _flag_possible_matches(df, keys_df)
    false_positives_df = flagged_df.where("_suspect").join(
        keys_df, keys_df.columns, "left_anti"
    )
    return (
        flagged_df.where("NOT _suspect")
        .select(df["*"])
        .union(false_positives_df.select(df["*"]))
    )


def _flag_possible_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    key_hash = F.xxhash64(*map(quoted, keys_df.columns))
    word_index = F.shiftrightunsigned("_sieve_hash", 64 - _WORD_BITS)
    bit_exprs = (
        f"shiftleft(1L, int((_sieve_hash >> {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter_df = (
        keys_df.select(key_hash.alias("_sieve_hash"))
        .groupBy(word_index.alias("_sieve_word"))
        .agg(F.bit_or(mask).alias("_sieve_bits"))
    )
    return (
        df.withColumn("_sieve_hash", key_hash)
        .join(F.broadcast(bloom_filter_df), word_index == F.col("_sieve_word"), "left")
        .withColumn("_suspect", F.col("_sieve_bits").bitwiseAND(mask).eqNullSafe(mask))
    )
