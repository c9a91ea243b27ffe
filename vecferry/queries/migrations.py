"""Run end-to-end migrations with various options and load the target collections."""

from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, NAMES_SCHEMA, SOURCE_KEY_COLUMN, Name
from vecferry.errors import MemoryBudgetError
from vecferry.functions.sql_text import literal, quoted
from vecferry.groups import (
    collect_by_collection,
    get_data_column_types,
    with_placement_columns,
)
from vecferry.jobs import load
from vecferry.jobs.cutover import cut_over
from vecferry.jobs.definitions import find_missing_indexes
from vecferry.jobs.inventory import estimate_memory
from vecferry.jobs.links import ForeignKey, migrate_linked
from vecferry.jobs.migrate import migrate
from vecferry.operators.summaries import fill_missing_collections
from vecferry.queries.rehearsal import (
    VECTOR,
    contents,
    definition_sizes,
    create_empty_target,
    reopen_store,
    source_snapshot,
    target_snapshot,
    vector_checksum,
    create_writable_target,
)
from vecferry.runtime.frames import empty_table, create_local_dataframe, union_all
from vecferry.runtime.scratch import create_scratch_folder
from vecferry.sources import FolderStore, SparkTables, TableFolder

# Plain tables in the data folder, grouped by target database.
TABLE_DATABASES = {
    "default": ("events",),
    "vec": ("embeddings",),
    "text": ("documents", "labels", "pages", "benchmark", "conversations"),
    "tpch": ("region", "nation", "customer", "supplier", "part", "orders", "lineitem"),
}


def migrate_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all collections to an empty target and report rows read and rows written."""
    target = create_empty_target(spark)
    report_df = migrate(source_snapshot(spark, data_dir), target)
    return (
        report_df.join(contents(target), NAME_COLUMNS)
        .join(definition_sizes(target), NAME_COLUMNS)
        .selectExpr(
            *NAME_COLUMNS,
            "progress_no",
            "n_collections",
            "rows_copied AS rows_read",
            "n_rows AS rows_written",
            "n_keys",
            "abs_sum",
            "n_aliases",
            "n_indexes",
        )
    )


def migrate_selected_collections(
    spark: SparkSession,
    data_dir: str,
    include: str = "support.*, shop.products,faq,media.frames,",
    skip: str = "support.tickets,media.thumbs",
) -> DataFrame:
    """Migrate collections matching ``include`` but not ``skip``, and summarize the target."""
    target = create_empty_target(spark)
    migrate(source_snapshot(spark, data_dir), target, include, skip)
    return contents(target).select(*NAME_COLUMNS, "n_rows", "n_keys", "abs_sum")


def migrate_into_target_db(
    spark: SparkSession,
    data_dir: str,
    include: str = "default.*,support.kb,shop_eu.products,media.*",
    target_db: str = "combined",
) -> DataFrame:
    """Migrate collections from several databases into one, without copying database properties."""
    target = create_empty_target(spark)
    report_df = migrate(
        source_snapshot(spark, data_dir), target, include, target_db=target_db
    )
    return (
        report_df.join(contents(target), NAME_COLUMNS)
        .join(definition_sizes(target), NAME_COLUMNS)
        .join(target.databases_table(), "db_name", "left")
        .selectExpr(
            "db_name AS target_db",
            "collection_name",
            "source_dbs[0] AS source_db",
            "n_rows",
            "abs_sum",
            "n_aliases",
            "coalesce(array_size(map_keys(props)), 0L) AS n_db_props",
        )
    )


def migrate_without_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all collections without index definitions and list the indexes still needed."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    migrate(source, target, skip_index=True)
    source_defs = source.collections()
    pending_df = create_local_dataframe(
        spark,
        (
            (
                *name,
                sorted(
                    index.index_name
                    for index in find_missing_indexes(source_defs[name], target_def)
                ),
            )
            for name, target_def in target.collections().items()
        ),
        f"{NAMES_SCHEMA}, pending_indexes array<string>",
    )
    counts_df = contents(target).select(*NAME_COLUMNS, "n_rows")
    return counts_df.join(definition_sizes(target), NAME_COLUMNS).join(
        pending_df, NAME_COLUMNS
    )


def append_into_existing_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to existing target collections, skipping those with a schema mismatch."""
    source = source_snapshot(spark, data_dir)
    target = create_writable_target(spark, data_dir)
    common_names = sorted(source.collections().keys() & target.collections().keys())
    before_df = _initial_row_counts(target, common_names)
    report_df = migrate(source, target, common_names, skip_schema=True, strict=False)
    return (
        report_df.join(before_df, NAME_COLUMNS)
        .join(contents(target, common_names), NAME_COLUMNS)
        .selectExpr(
            *NAME_COLUMNS,
            "status",
            "rows_before",
            "rows_copied AS rows_appended",
            "n_rows AS rows_after",
            "abs_sum",
        )
    )


def replace_existing_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all collections, replacing conflicting target collections and keeping the rest."""
    target = create_writable_target(spark, data_dir)
    before_df = _initial_row_counts(target, target.collections())
    report_df = migrate(
        source_snapshot(spark, data_dir), target, if_exists="replace", strict=False
    )
    return (
        contents(target)
        .join(definition_sizes(target), NAME_COLUMNS)
        .join(report_df, NAME_COLUMNS, "left")
        .join(before_df, NAME_COLUMNS, "left")
        .selectExpr(
            *NAME_COLUMNS,
            "coalesce(status, 'kept') AS action",
            "coalesce(rows_before, 0) AS rows_before",
            "n_rows AS rows_after",
            "abs_sum",
            "n_indexes",
        )
    )


def merge_collections(
    spark: SparkSession, data_dir: str, target_db: str = "combined"
) -> DataFrame:
    """Merge same-named collections into one database, rejecting those with a schema mismatch."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    report_df = migrate(source, target, target_db=target_db, merge=True, strict=False)
    return (
        report_df.join(contents(target), NAME_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            "collection_name",
            """CASE WHEN status = 'mismatch' THEN 'refused'
                WHEN size(source_dbs) > 1 THEN 'merged' ELSE 'copied' END AS status""",
            "bigint(size(source_dbs)) AS n_sources",
            "n_rows",
            "n_keys",
            "abs_sum",
        )
    )


def migrate_table_folder(
    spark: SparkSession,
    data_dir: str,
    databases: Mapping[str, Iterable[str]] = TABLE_DATABASES,
) -> DataFrame:
    """Migrate tables using inferred schemas and profile every migrated column."""
    target = create_empty_target(spark)
    migrate(TableFolder(spark, data_dir, databases), target)
    target = reopen_store(target)
    return union_all(
        _profile_columns(name, target.table(name)) for name in target.collections()
    )


def migrate_into_spark_tables(
    spark: SparkSession, data_dir: str, prefix: str = "rehearsal_"
) -> DataFrame:
    """Migrate all collections to session catalog tables and query each table and view.

    The databases remain in the catalog under ``prefix`` because the returned DataFrame reads
    from them. A later call with the same prefix replaces their tables.
    """
    source = source_snapshot(spark, data_dir)
    target = SparkTables(spark, prefix, create_scratch_folder(spark, "tables"))
    migrate(source, target, if_exists="replace")
    names_and_aliases = [
        Name(collection.db_name, name)
        for collection in source.collections().values()
        for name in (collection.collection_name, *collection.alias_names)
    ]
    tables = (
        with_placement_columns(name, spark.table(target.table_name(name)))
        for name in names_and_aliases
    )
    return _compute_collection_totals(
        spark, names_and_aliases, tables
    ).withColumnRenamed("collection_name", "known_as")


def load_collections(
    spark: SparkSession,
    data_dir: str,
    include: str = "default.*,support.*",
    skip: str = "default.notes",
) -> DataFrame:
    """Load the selected target collections into memory, skipping those already loaded."""
    target = create_writable_target(spark, data_dir)
    load.load_named_collections(target, target_snapshot(spark, data_dir).loaded_names())
    report_df = load.load_collections(
        source_snapshot(spark, data_dir), target, include, skip
    )
    return report_df.join(_loaded_collection_stats(target), NAME_COLUMNS).select(
        *NAME_COLUMNS,
        "status",
        "loaded_after",
        "n_rows",
        "progress_no",
        "n_collections",
    )


def load_within_memory_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load databases sequentially with a memory budget of 75% of the target's total size."""
    source = source_snapshot(spark, data_dir)
    target = create_writable_target(spark, data_dir)
    load.load_named_collections(target, target_snapshot(spark, data_dir).loaded_names())
    sizes = {
        n: v.vector_bytes + v.text_bytes
        for n, v in collect_by_collection(estimate_memory(target)).items()
    }
    budget, outcomes = sum(sizes.values()) * 3 // 4, {}
    common_names = sorted(source.collections().keys() & sizes.keys())
    for names in (
        list(members) for _, members in groupby(common_names, lambda name: name.db_name)
    ):
        try:
            report = collect_by_collection(
                load.load_collections(source, target, names, memory_budget=budget)
            )
            outcomes |= {
                name: (row.needed_bytes, row.status) for name, row in report.items()
            }
        except MemoryBudgetError as error:
            for name in names:
                status = "skipped" if target.is_loaded(name) else "refused"
                outcomes[name] = error.needed_bytes, status
    return create_local_dataframe(
        spark,
        (
            (*name, sizes[name], needed_bytes, budget, status, target.is_loaded(name))
            for name, (needed_bytes, status) in outcomes.items()
        ),
        f"""{NAMES_SCHEMA}, n_bytes bigint, needed_bytes bigint, budget_bytes bigint,
        status string, loaded_after boolean""",
    )


def migrate_linked_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate with new customer and order keys, then join line items on remapped foreign keys."""
    tables = ("customer", "orders", "lineitem")
    customer, orders, lineitem = (Name("tpch", table) for table in tables)
    target = create_empty_target(spark)
    migrate_linked(
        TableFolder(spark, data_dir, {"tpch": tables}),
        target,
        [
            ForeignKey(orders, "o_custkey", customer),
            ForeignKey(lineitem, "l_orderkey", orders),
        ],
        f"{target.uri}/broken_links",
        auto_id=[customer, orders],
    )
    target = reopen_store(target)

    def read_target(name: Name, *columns: str) -> DataFrame:
        return target.read(target.group([name]), located=True).selectExpr(*columns)

    def build_key_exprs(key: str) -> tuple[str, str]:
        return f"{SOURCE_KEY_COLUMN} AS old_{key[2:]}", f"{key} AS new_{key[2:]}"

    orders_df = read_target(
        orders,
        *build_key_exprs("o_orderkey"),
        "o_totalprice",
        "o_custkey AS new_custkey",
    )
    return (
        read_target(lineitem, "l_partkey", "l_linenumber", "l_orderkey AS new_orderkey")
        .join(orders_df, "new_orderkey", "left")
        .join(
            read_target(customer, *build_key_exprs("c_custkey"), "c_name"),
            "new_custkey",
            "left",
        )
        .select(
            "l_partkey",
            "l_linenumber",
            "old_orderkey",
            "new_orderkey",
            "o_totalprice",
            "old_custkey",
            "new_custkey",
            "c_name",
        )
    )


def migrate_verify_load(
    spark: SparkSession,
    data_dir: str,
    include: str = "support.*,shop.*,media.*",
    skip: str = "media.thumbs",
    target_db: str = "serving",
) -> DataFrame:
    """Cut over to a serving database and query each collection that was verified and loaded."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    report_dir = f"{target.uri}/reports"
    report_df = cut_over(
        source, target, include, skip, target_db=target_db, report_dir=report_dir
    )
    return report_df.join(_loaded_collection_stats(target), NAME_COLUMNS).selectExpr(
        "collection_name",
        "source_dbs[0] AS source_db",
        "n_source",
        "n_missing",
        "n_extra",
        "status",
        "n_rows",
        "abs_sum",
    )


def _initial_row_counts(target: FolderStore, names: Iterable[Name]) -> DataFrame:
    return contents(target, names).selectExpr(*NAME_COLUMNS, "n_rows AS rows_before")


def _loaded_collection_stats(target: FolderStore) -> DataFrame:
    """Compute ``n_rows`` and ``abs_sum`` for each loaded collection from its in-memory data."""
    loaded_names = [name for name in target.collections() if target.is_loaded(name)]
    return _compute_collection_totals(
        target.spark, loaded_names, map(target.table, loaded_names)
    )


def _compute_collection_totals(
    spark: SparkSession, names: list[Name], tables: Iterable[DataFrame]
) -> DataFrame:
    empty_df = empty_table(spark, f"{NAMES_SCHEMA}, {VECTOR} array<float>")
    combined_df = union_all(
        [empty_df, *(table.to(empty_df.schema) for table in tables)]
    )
    stats_df = combined_df.groupBy(NAME_COLUMNS).agg(
        F.count("*").alias("n_rows"), vector_checksum()
    )
    return fill_missing_collections(names, stats_df)


def _profile_columns(name: Name, df: DataFrame) -> DataFrame:
    profiles = []
    for column_no, (column, data_type) in enumerate(
        get_data_column_types(df).items(), start=1
    ):
        column_ref = quoted(column)
        text_bytes = (
            f"coalesce(sum(octet_length({column_ref})), 0)"
            if data_type == "string"
            else "NULL"
        )
        profiles.append(
            f"""struct({literal(column)} AS column_name, {column_no}L AS column_no,
                {literal(data_type)} AS data_type, count(*) AS n_rows,
                count(*) - count({column_ref}) AS n_nulls, bigint({text_bytes}) AS text_bytes)"""
        )
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").selectExpr(
        f"{literal(name.db_name)} AS db_name",
        f"{literal(name.collection_name)} AS collection_name",
        "inline(profiles)",
    )
