"""Dry-run a table of submitted run requests whose options are raw user input.

The table has the columns ``request_id``, ``source_uri``, ``target_uri``, ``include_list``,
``skip_list``, ``target_db`` and ``batch_size``; null means unspecified. Selections follow the
rules in ``plans.selection``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import DEFAULT_DB, NAME_COLUMNS
from vecferry.plans.selection import TRIM_CHARS, QUALIFIED_TOKEN, WILDCARD
from vecferry.sources.connector import DEFAULT_BATCH_SIZE

_WELL_FORMED = rf"^(?:[^.]+|{QUALIFIED_TOKEN})\z"
_LOOKUP_KEY = ["list_name", "pattern"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Run the store-independent checks on each request and flag whether it is runnable."""
    raw_batch_size = F.coalesce("batch_size", F.lit(str(DEFAULT_BATCH_SIZE)))
    batch_size = F.when(raw_batch_size.rlike(r"^\+?[0-9]+\z"), raw_batch_size)
    same_store = F.expr("(source_uri = target_uri) IS TRUE")
    return requests.select(
        "request_id",
        _is_malformed().alias("bad_selection"),
        F.nullifzero(batch_size.try_cast("int")).alias("batch_rows"),
        _is_blank("target_uri").alias("no_target"),
        (same_store & _is_blank("target_db")).alias("self_copy"),
    ).withColumn(
        "runnable",
        F.expr("NOT (bad_selection OR no_target OR self_copy OR batch_rows IS NULL)"),
    )


def resolve_requests(
    requests: DataFrame, definitions: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the selection count, target database and row count per request and selected name.

    ``counts`` contains ``n_rows`` per collection. Names missing from the catalog get a null
    ``n_rows``, and malformed requests produce no rows.
    """
    tokens = _explode_tokens(requests.where(~_is_malformed()), _include_list())
    expansions = definitions.select(
        F.explode(F.array(F.lit(WILDCARD), _database_wildcard())).alias("pattern"),
        _full_name().alias("expansion"),
    )
    is_wildcard = (F.col("list_name") == "include") & F.col("pattern").rlike(
        r"(^|\.)\*\z"
    )
    selected = (
        tokens.join(
            expansions.withColumn("list_name", F.lit("include")), _LOOKUP_KEY, "left"
        )
        .withColumn(
            "name", F.when(is_wildcard, F.col("expansion")).otherwise(F.col("pattern"))
        )
        .groupBy("request_id", "target_db", "name")
        .agg(F.expr("sum(IF(list_name = 'include', 1, -1)) AS times_selected"))
        .where("name IS NOT NULL AND times_selected > 0")
    )
    db_name = F.substring_index("name", ".", 1)
    target_db = F.when(_is_blank("target_db"), db_name).otherwise(F.col("target_db"))
    resolved = selected.select(
        "request_id",
        db_name.alias("db_name"),
        F.substring_index("name", ".", -1).alias("collection_name"),
        "times_selected",
        target_db.alias("target_db"),
    )
    return resolved.join(counts, NAME_COLUMNS, "left").select(
        *resolved.columns, "n_rows"
    )


def unmatched_tokens(
    requests: DataFrame, databases: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return the include tokens and skip entries that match nothing in the catalog."""
    list_name = F.explode(F.array(F.lit("include"), F.lit("skip")))
    known_patterns = definitions.select(
        list_name.alias("list_name"), _full_name().alias("pattern")
    )
    known_patterns = known_patterns.union(
        databases.select(F.lit("include"), _database_wildcard())
    )
    return (
        _explode_tokens(requests, F.col("include_list"))
        .where((F.col("list_name") == "skip") | (F.col("token") != WILDCARD))
        .join(known_patterns, _LOOKUP_KEY, "left_anti")
        .groupBy("request_id", "list_name", "token")
        .agg(F.count("*").alias("times_given"))
    )


def _explode_tokens(requests: DataFrame, include_list: Column) -> DataFrame:
    """Explode the include and skip lists into one row per token, with its lookup pattern."""
    token_map = F.create_map(
        F.lit("include"),
        _parse_tokens(include_list),
        F.lit("skip"),
        _split_list(F.col("skip_list")),
    )
    token = F.col("token")
    pattern = (
        F.when((F.col("list_name") == "skip") | (token == WILDCARD), token)
        .when(token.contains("."), F.rtrim(token, F.lit(".")))
        .otherwise(F.concat(F.lit(f"{DEFAULT_DB}."), token))
    )
    return (
        requests.select(
            "request_id", "target_db", F.explode(token_map).alias("list_name", "tokens")
        )
        .select(
            "request_id", "target_db", "list_name", F.explode("tokens").alias("token")
        )
        .where(token != "")
        .withColumn("pattern", pattern)
    )


def _is_malformed() -> Column:
    include_list = _include_list()
    has_bad_token = F.exists(
        _parse_tokens(include_list), lambda token: ~token.rlike(_WELL_FORMED)
    )
    return _is_blank(include_list) | has_bad_token


def _include_list() -> Column:
    return F.coalesce("include_list", F.lit(WILDCARD))


def _parse_tokens(text: Column) -> Column:
    return F.transform(_split_list(text), _trim)


def _split_list(text: Column) -> Column:
    trimmed = F.rtrim(_trim(text), F.lit(","))
    return F.when(trimmed != "", F.split(trimmed, ",")).otherwise(F.array())


def _trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def _is_blank(text: Column | str) -> Column:
    return F.coalesce(_trim(text), F.lit("")) == ""


def _full_name() -> Column:
    return F.concat_ws(".", *NAME_COLUMNS)


def _database_wildcard() -> Column:
    return F.concat("db_name", F.lit(f".{WILDCARD}"))
