"""Tests for built-in queries with no exact SQL reference: approximate, nondeterministic or JSON results."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.comparing import assert_matches_sql, assert_same_rows, records, run_sql
from tests.json_model import as_type, json_type, parse, parse_object
from vecferry.queries import (
    copies,
    copies_sql,
    dynamic,
    inventory,
    inventory_sql,
    migrations,
    updates,
    updates_sql,
    verification,
    verification_sql,
)

ROW_KEY = ("db_name", "collection_name", "passage_id")


def get_collection_key(row):
    return row["db_name"], row["collection_name"]


def index_by_collection(rows):
    return {get_collection_key(row): row for row in rows}


def select_columns(row, columns):
    return {column: row[column] for column in columns}


def to_hashable_rows(rows, columns):
    """Return the given columns of each row as a set of tuples for exact comparison."""

    def to_hashable(value):
        return value if isinstance(value, Decimal) else repr(value)

    return {tuple(to_hashable(row[column]) for column in columns) for row in rows}


def test_table_folder_migration_preserves_all_columns(spark, data_dir):
    expected = []
    for db_name, tables in migrations.TABLE_DATABASES.items():
        for name in tables:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            dtypes = spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes
            for position, (column, data_type) in enumerate(dtypes, start=1):
                values, n_bytes = table[column], None
                if data_type == "string":
                    n_bytes = pc.sum(pc.binary_length(values)).as_py() or 0
                profile = (data_type, len(values), values.null_count, n_bytes)
                expected.append((db_name, name, column, position, *profile))
    assert_same_rows(
        migrations.migrate_table_folder(spark, data_dir).collect(), expected
    )


def test_assigned_keys_are_unique_and_other_values_unchanged(spark, data_dir):
    result = copies.copy_with_new_ids(spark, data_dir)
    assert_matches_sql(
        result.drop("image_id"), data_dir, copies_sql.IMAGES_WITH_KEPT_IDS
    )
    assigned = [
        (get_collection_key(row), row.image_id)
        for row in result.where("kept_id IS NULL").collect()
    ]
    assert len(set(assigned)) == len(assigned) > 0
    assert result.where("image_id IS NULL OR image_id != kept_id").isEmpty()


def test_batches_do_not_exceed_batch_size(spark, data_dir):
    result = copies.copy_in_batches(spark, data_dir, batch_size=40)
    totals_df = result.drop("n_batches", "largest_batch")
    assert_matches_sql(totals_df, data_dir, copies_sql.BATCH_TOTALS)
    rows = result.collect()
    assert all(row.n_batches >= row.n_rows / 40 for row in rows)
    assert max(row.largest_batch for row in rows) == 40


def test_bucket_assignment_is_consistent_across_collections(spark, data_dir):
    result = copies.layout_by_partition_key(spark, data_dir)
    assert_matches_sql(result.drop("bucket"), data_dir, copies_sql.PARTITION_KEY_COUNTS)
    buckets_by_key = defaultdict(set)
    for row in result.collect():
        assert 0 <= row.bucket < row.num_partitions
        buckets_by_key[row.key_value, row.num_partitions].add(row.bucket)
    assert {len(buckets) for buckets in buckets_by_key.values()} == {1}


def test_merge_keeps_latest_rows_intact(spark, data_dir):
    result = copies.merge_keep_latest(spark, data_dir)
    assert_matches_sql(
        result.select(result.columns[:5]), data_dir, copies_sql.LATEST_LISTINGS
    )
    latest_df = result.drop("n_candidates")
    inputs = run_sql(data_dir, "SELECT *, db_name AS source_db FROM listings")
    assert to_hashable_rows(records(latest_df), latest_df.columns) <= to_hashable_rows(
        inputs, latest_df.columns
    )


def test_upsert_takes_each_row_intact_from_source_or_target(spark, data_dir):
    result = updates.upsert_into_target(spark, data_dir)
    assert_matches_sql(
        result.drop("body", "embedding"), data_dir, updates_sql.UPSERTED_KEYS
    )
    columns = (*ROW_KEY, "written_at", "body", "embedding")
    table_by_predicate = {
        "action != 'kept'": "passages",
        "action = 'kept'": "target_passages",
    }
    for predicate, table in table_by_predicate.items():
        input_rows = to_hashable_rows(run_sql(data_dir, f"FROM {table}"), columns)
        assert to_hashable_rows(records(result.where(predicate)), columns) <= input_rows


def test_fingerprints_match_iff_copies_are_equal(spark, data_dir):
    result = verification.reconcile_fingerprints(spark, data_dir)
    comparison_df = result.drop("source_print", "target_print")
    assert_matches_sql(comparison_df, data_dir, verification_sql.EQUAL_COPIES)
    for row in result.collect():
        assert len(row.source_print) == len(row.target_print) == 64
        assert (row.source_print == row.target_print) == row.is_equal


def test_full_sample_gives_exact_mismatch_rates(spark, data_dir):
    result = verification.sample_verify_copy(spark, data_dir, fraction=1)
    assert_matches_sql(result, data_dir, verification_sql.KEY_MISMATCH_RATES)


def test_ten_percent_sample_is_deterministic_and_within_tolerance(spark, data_dir):
    sampled = index_by_collection(
        records(verification.sample_verify_copy(spark, data_dir))
    )
    assert sampled == index_by_collection(
        records(verification.sample_verify_copy(spark, data_dir))
    )
    for exact in run_sql(data_dir, verification_sql.KEY_MISMATCH_RATES):
        row = sampled[get_collection_key(exact)]
        assert abs(row["n_sampled"] - exact["n_keys"] / 10) <= 2 + 1.5 * math.sqrt(
            row["n_keys"]
        )
        if row["n_sampled"]:
            assert abs(row["bad_share"] - exact["bad_share"]) <= 2.5 / math.sqrt(
                row["n_sampled"]
            )


def test_distinct_key_estimates_are_within_tolerance(spark, data_dir):
    estimates = index_by_collection(
        inventory.approx_distinct_keys(spark, data_dir).collect()
    )
    exact = index_by_collection(run_sql(data_dir, inventory_sql.EXACT_KEY_COUNTS))
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        assert row.approx_keys <= row.n_rows == exact[name]["n_rows"]
        assert (
            abs(row.approx_keys - exact[name]["n_keys"]) <= 0.03 * exact[name]["n_keys"]
        )


def test_row_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    estimates = index_by_collection(
        inventory.approx_row_size_quantiles(spark, data_dir).collect()
    )
    exact = index_by_collection(run_sql(data_dir, inventory_sql.SORTED_ROW_SIZES))
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        sizes = exact[name]["sizes"]
        assert (row.n_rows, row.max_bytes) == (len(sizes), sizes[-1])
        for percentile in (50, 90, 99):
            ranks = [
                i
                for i, size in enumerate(sizes, 1)
                if size == row[f"p{percentile}_bytes"]
            ]
            rank_error = min(
                abs(rank - percentile / 100 * len(sizes)) for rank in ranks
            )
            assert rank_error <= 0.005 * len(sizes) + 1


def test_reports_all_hot_partition_keys_and_no_cold_keys(spark, data_dir):
    reported = {
        (get_collection_key(row), row.key_value): row
        for row in inventory.approx_hot_partition_keys(spark, data_dir).collect()
    }
    exact = run_sql(data_dir, copies_sql.PARTITION_KEY_COUNTS)
    totals = Counter()
    for row in exact:
        totals[get_collection_key(row)] += row["n_rows"]
    for row in exact:
        total = totals[get_collection_key(row)]
        estimate = reported.get((get_collection_key(row), row["key_value"]))
        if estimate:
            assert estimate.collection_rows == total and row["n_rows"] >= 0.008 * total
            assert abs(estimate.approx_rows - row["n_rows"]) <= 0.001 * total
        else:
            assert row["n_rows"] < 0.01 * total


def test_unpacked_fields_match_python_reference(spark, data_dir):
    expected = [
        select_columns(row, ROW_KEY)
        | {
            "member_name": name,
            "json_type": json_type(value),
            "text_value": as_type(value, "string"),
            "number_value": as_type(value, "double"),
            "bool_value": as_type(value, "boolean"),
            "json_text": value,
        }
        for row in run_sql(data_dir, "FROM passages")
        for name, value in (parse_object(row["extra"]) or {}).items()
    ]
    actual = records(dynamic.unpack_dynamic_fields(spark, data_dir))
    assert_same_rows(
        [row | {"json_text": parse(row["json_text"])} for row in actual], expected
    )


def test_packed_fields_match_python_reference(spark, data_dir):
    expected = []
    for row in run_sql(data_dir, "FROM passages"):
        column_values = {
            column: row[column]
            for column in ("doc_ref", "tags")
            if row[column] is not None
        }
        members = (parse_object(row["extra"]) or {}) | column_values
        tags = as_type(members.get("tags"), "array")
        packed = {
            "extra": members,
            "member_names": sorted(members),
            "packed_doc_ref": as_type(members.get("doc_ref"), "string"),
            "n_tags": None if tags is None else len(tags),
        }
        expected.append(select_columns(row, ROW_KEY) | packed)
    actual = records(dynamic.pack_dynamic_fields(spark, data_dir))
    assert_same_rows([row | {"extra": parse(row["extra"])} for row in actual], expected)


def test_promoted_fields_match_python_reference(spark, data_dir):
    expected = []
    for row in run_sql(data_dir, "FROM passages"):
        members = parse_object(row["extra"]) or {}
        promoted = {
            name: as_type(members.get(name), dtype)
            for name, dtype in dynamic.COMMON_FIELDS.items()
        }
        remaining_names = sorted(name for name in members if promoted.get(name) is None)
        expected.append(
            select_columns(row, ROW_KEY) | promoted | {"rest_names": remaining_names}
        )
    assert_same_rows(records(dynamic.promote_dynamic_fields(spark, data_dir)), expected)


def classify_json_line(members, dim):
    if dim is None:
        return "unknown_collection"
    if members is None:
        return "bad_json"
    if as_type(members.get("passage_id"), "bigint") is None:
        return "bad_id"
    if {json_type(members.get(name)) for name in ("tenant", "body")} - {
        "string",
        "null",
    }:
        return "bad_text"
    element_types = list(
        map(json_type, as_type(members.get("embedding"), "array") or [])
    )
    return "ok" if element_types == ["number"] * dim else "bad_vector"


def test_imported_lines_match_python_reference(spark, data_dir):
    dims = {
        get_collection_key(row): field["dim"]
        for row in run_sql(
            data_dir, "FROM source_collections WHERE row_table = 'passages'"
        )
        for field in row["field_defs"]
        if field["field_name"] == "embedding"
    }
    expected = []
    for line in run_sql(data_dir, "FROM dump_lines"):
        members = parse_object(line["payload"])
        values = [None] * 5
        status = classify_json_line(members, dims.get(get_collection_key(line)))
        if status == "ok":
            key, vector = int(members.pop("passage_id")), members.pop("embedding")
            texts = members.pop("tenant", None), members.pop("body", None)
            values = [
                key,
                *texts,
                [float(np.float32(x)) for x in vector],
                sorted(members),
            ]
        expected.append((line["line_id"], status, *values))
    assert_same_rows(dynamic.import_dump_lines(spark, data_dir).collect(), expected)
