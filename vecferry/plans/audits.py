"""Audit reports on collection definitions: preflight conflicts and source/target differences."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS

_SETTINGS = ("description", "auto_id", "enable_dynamic", "consistency", "num_shards")

_FIELD_ATTRIBUTES = (
    "data_type",
    "dim",
    "max_length",
    "is_primary",
    "is_partition_key",
    "is_nullable",
)


def flatten_collisions(definitions: DataFrame, counts: DataFrame) -> DataFrame:
    """Find collection names used in multiple databases and report whether they can be merged.

    ``counts`` must contain ``n_rows`` for every collection.
    """
    signature = "sort_array(transform(field_defs, f -> struct(f.field_name, f.data_type, f.dim)))"
    merge_signature = F.expr(f"struct(auto_id, {signature})")
    return (
        definitions.join(counts, NAME_COLUMNS)
        .groupBy("collection_name")
        .agg(
            F.sort_array(F.collect_set("db_name")).alias("source_dbs"),
            F.sum("n_rows").alias("n_rows"),
            F.max("n_rows").alias("largest_rows"),
            (F.min(merge_signature) == F.max(merge_signature)).alias("mergeable"),
        )
        .where("size(source_dbs) > 1")
    )


def find_alias_conflicts(
    source: DataFrame, target: DataFrame, target_db: str
) -> DataFrame:
    """Find aliases that would conflict if all of ``source`` were migrated into ``target_db``.

    Collections and aliases share a database's namespace, so an alias can conflict with either.
    """
    claims = _claimed_names(source, "source").union(
        _claimed_names(target.where(F.col("db_name") == target_db), "target")
    )
    return (
        claims.groupBy("claimed_name")
        .agg(
            F.sort_array(F.collect_set("claimant")).alias("claimants"),
            F.count_if("as_alias").alias("n_alias_claims"),
        )
        .where("size(claimants) > 1 AND n_alias_claims > 0")
    )


def schema_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the schemas of collections in both stores, returning one row per field mismatch."""
    field_map_sql = (
        "map_from_entries(transform(field_defs, f -> struct(f.field_name, f)))"
    )
    field_pairs = (
        source.selectExpr(*NAME_COLUMNS, f"{field_map_sql} AS source")
        .join(
            target.selectExpr(*NAME_COLUMNS, f"{field_map_sql} AS target"), NAME_COLUMNS
        )
        .selectExpr(
            *NAME_COLUMNS,
            """inline(map_values(map_zip_with(source, target,
                (name, s, t) -> struct(name AS field_name, s AS source, t AS target))))""",
        )
    )
    attributes_sql = ", ".join(
        f"struct('{attr}' AS problem, string(source.{attr}) AS source_value,"
        f" string(target.{attr}) AS target_value)"
        for attr in _FIELD_ATTRIBUTES
    )
    missing_status = F.expr(
        "CASE WHEN target IS NULL THEN 'missing_in_target'"
        " WHEN source IS NULL THEN 'missing_in_source' END"
    )
    return (
        field_pairs.selectExpr("*", f"inline(array({attributes_sql}))")
        .where("source_value IS DISTINCT FROM target_value")
        .where(missing_status.isNull() | (F.col("problem") == "data_type"))
        .withColumn("problem", F.coalesce(missing_status, "problem"))
        .drop("source", "target")
    )


def definition_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per ``attribute`` that differs between a source collection and its copy.

    An ``item`` of any ``kind`` (e.g. an index) that exists on only one side is reported with the
    single attribute ``present``, as is a collection missing from the target. Source and target
    values are cast to strings.
    """
    is_keyed = F.expr("exists(field_defs, f -> f.is_partition_key) AS is_keyed")
    matched = source.select(*NAME_COLUMNS, is_keyed).join(
        target.select(NAME_COLUMNS), NAME_COLUMNS
    )
    source_items, target_items = (
        _items(definitions.join(matched, NAME_COLUMNS), side)
        for definitions, side in ((source, "source"), (target, "target"))
    )
    attributes_sql = """IF(source IS NULL OR target IS NULL,
        array(('present', string(source IS NOT NULL), string(target IS NOT NULL))),
        transform(array_union(map_keys(source), map_keys(target)),
            name -> struct(name AS col1, source[name] AS col2, target[name] AS col3)))"""
    differences = source_items.join(
        target_items, [*NAME_COLUMNS, "kind", "item"], "full"
    ).selectExpr(
        *NAME_COLUMNS,
        "kind",
        "item",
        f"inline({attributes_sql}) AS (attribute, source_value, target_value)",
    )
    missing_in_target = source.join(target, NAME_COLUMNS, "left_anti").selectExpr(
        *NAME_COLUMNS,
        "'collection'",
        "collection_name",
        "'present'",
        "'true'",
        "'false'",
    )
    return differences.where("source_value IS DISTINCT FROM target_value").union(
        missing_in_target
    )


def _items(definitions: DataFrame, side: str) -> DataFrame:
    """Explode definitions into rows of ``kind``, ``item`` and an attribute map named ``side``."""

    def build_items_sql(
        kind: str, array_sql: str, name_sql: str, attributes_sql: str
    ) -> str:
        struct_sql = (
            f"struct('{kind}' AS kind, {name_sql} AS item, {attributes_sql} AS {side})"
        )
        return f"coalesce(transform({array_sql}, x -> {struct_sql}), array())"

    def build_map_sql(prefix: str, names: Iterable[str]) -> str:
        pairs = ", ".join(f"'{name}', string({prefix}{name})" for name in names)
        return f"CAST(map({pairs}) AS map<string,string>)"

    settings_sql = f"""filter(map_entries({build_map_sql("", (*_SETTINGS, "num_partitions"))}),
        setting -> is_keyed OR setting.key != 'num_partitions')"""
    params_sql = "transform_keys(coalesce(x.params, map()), (name, value) -> concat('params.', name))"
    index_sql = f"map_concat({build_map_sql('x.', ('field_name', 'index_type', 'metric'))}, {params_sql})"
    item_arrays = (
        build_items_sql(
            "setting", settings_sql, "x.key", build_map_sql("x.", ["value"])
        ),
        build_items_sql(
            "property", "map_entries(props)", "x.key", build_map_sql("x.", ["value"])
        ),
        build_items_sql(
            "field",
            "field_defs",
            "x.field_name",
            build_map_sql("x.", _FIELD_ATTRIBUTES),
        ),
        build_items_sql("partition", "partition_names", "x", build_map_sql("", ())),
        build_items_sql("alias", "alias_names", "x", build_map_sql("", ())),
        build_items_sql("index", "index_defs", "x.index_name", index_sql),
    )
    return definitions.selectExpr(
        *NAME_COLUMNS, f"inline(concat({', '.join(item_arrays)}))"
    )


def _claimed_names(definitions: DataFrame, store: str) -> DataFrame:
    names_sql = "array_union(array(collection_name), coalesce(alias_names, array()))"
    return definitions.selectExpr(
        "*", f"explode({names_sql}) AS claimed_name"
    ).selectExpr(
        "claimed_name",
        f"concat('{store}:', db_name, '.', collection_name) AS claimant",
        "array_contains(alias_names, claimed_name) AS as_alias",
    )
