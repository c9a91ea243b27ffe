import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.samples import (
    FIELDS,
    Item,
    MemorySource,
    collection,
    populate_store,
    collect_items,
)
from vecferry import (
    FolderStore,
    Index,
    Name,
    PreflightError,
    SelectionError,
    Snapshot,
    SparkTables,
    StoreError,
    TableFolder,
    VerificationError,
    cut_over,
    load_collections,
    migrate,
)
from vecferry.jobs.definitions import add_missing_indexes, ensure_collections
from vecferry.jobs.export import export_json, restore_json
from vecferry.jobs.verify import verify_definitions
from vecferry.queries.rehearsal import reopen_store
from vecferry.runtime import frames

AX = Name("a", "x")
AY = Name("a", "y")
BX = Name("b", "x")
INDEX = Index("by_vec", "vec", "FLAT", "L2")
ITEMS = [
    Item(1),
    Item(1),
    Item(2, partition_name="p"),
    Item(3, collection_name="y"),
    Item(3, collection_name="y"),
    Item(4, db_name="b"),
]
WIDER_VECTOR_FIELDS = tuple(replace(field, dim=field.dim and 3) for field in FIELDS)


@pytest.fixture
def source(spark):
    collections = [
        collection("a.x", index_defs=(INDEX,), alias_names=("main",)),
        collection("a.y", auto_id=True, alias_names=("latest",)),
        collection("b.x", alias_names=("latest",)),
        collection("default.z"),
    ]
    return MemorySource(spark, collections, ITEMS, {"a": {"owner": "me"}, "unused": {}})


def collect_statuses(report):
    return {
        f"{row.db_name}.{row.collection_name}": row.status for row in report.collect()
    }


def read_ids(store, name):
    return sorted(item.id for item in collect_items(reopen_store(store).table(name)))


def list_store_files(store):
    return sorted(Path(store.uri.removeprefix("file:")).rglob("*"))


def test_migrates_definitions_and_rows(source, target, caplog):
    with caplog.at_level(logging.INFO, "vecferry"):
        report = migrate(source, target)
    assert [row.rows_copied for row in report.collect()] == [3, 2, 1, 0]
    assert target.databases() == {"a": {"owner": "me"}, "b": {}}
    assert target.collections()[AX] == source.collections()[AX].with_partitions(["p"])
    assert sorted(collect_items(target.table(AX))) == ITEMS[:3]
    assert len(set(read_ids(target, AY))) == 2
    assert (
        "[4/4]" in caplog.text and "Migrated 4 collections with 6 rows" in caplog.text
    )


def test_collections_with_same_schema_share_one_scan(source, target, monkeypatch):
    scans, read = [], source.read
    monkeypatch.setattr(
        source, "read", lambda group: scans.append(group) or read(group)
    )
    migrate(source, target)
    assert [len(group) for group in scans] == [4]


@pytest.mark.parametrize(("shuffle", "n_files"), [(True, 1), (False, 2)])
def test_shuffle_writes_one_file_per_partition(
    spark, target, monkeypatch, shuffle, n_files
):
    source = MemorySource(spark, [collection()], map(Item, range(20)))
    read = source.read
    monkeypatch.setattr(source, "read", lambda group: read(group).repartition(2, "id"))
    migrate(source, target, shuffle=shuffle)
    assert len(target.table(AX).inputFiles()) == n_files


def test_empty_selection_migrates_nothing(source, target):
    assert migrate(source, target, "unused.*").isEmpty()
    assert list_store_files(target) == []


@pytest.mark.parametrize(
    ("options", "error", "message"),
    [
        ({"include": "a.x,,b.x"}, SelectionError, "malformed"),
        ({"include": "a.x,a.gone"}, SelectionError, "a.gone"),
        (
            {"include": "a.x,b.x", "target_db": "t"},
            PreflightError,
            "would all become t.x",
        ),
        ({"include": "a.y,b.x", "target_db": "t"}, PreflightError, "alias t.latest"),
        ({"skip_schema": True}, PreflightError, "a.x is not in the target"),
        ({"batch_size": 0}, ValueError, "batch_size"),
        ({"if_exists": "ignore"}, ValueError, "if_exists"),
    ],
)
def test_failed_validation_writes_nothing(source, target, options, error, message):
    with pytest.raises(error, match=message):
        migrate(source, target, **options)
    assert list_store_files(target) == []


def test_dry_run_returns_report_without_writing(source, target):
    assert collect_statuses(migrate(source, target, "b.*", dry_run=True)) == {
        "b.x": "created"
    }
    assert list_store_files(target) == []


def test_preflight_reports_all_conflicts(source, target):
    populate_store(
        target,
        [collection("a.y"), collection("b.x"), collection("a.w", alias_names=("x",))],
        [],
    )
    files_before = list_store_files(target)
    with pytest.raises(PreflightError) as exc_info:
        migrate(source, target)
    assert exc_info.value.problems == [
        "a.y exists in the target",
        "b.x exists in the target",
        "alias a.x is claimed by several collections",
    ]
    assert list_store_files(target) == files_before


@pytest.mark.parametrize("options", [{"skip_schema": True}, {"if_exists": "replace"}])
def test_rejects_copying_collection_onto_itself(target, options):
    populate_store(target, [collection()], ITEMS)
    with pytest.raises(PreflightError, match="onto itself"):
        migrate(reopen_store(target), target, **options)


def test_copies_to_another_database_in_same_store(target):
    populate_store(target, [collection()], ITEMS)
    migrate(target, target, target_db=" t ")
    assert read_ids(target, Name("t", "x")) == read_ids(target, AX) == [1, 1, 2]


def test_skip_schema_appends_to_compatible_collections(source, target):
    existing_collections = [
        collection("a.x", field_defs=FIELDS[::-1]),
        collection("b.x", field_defs=WIDER_VECTOR_FIELDS),
    ]
    populate_store(target, existing_collections, [Item(9)])
    with pytest.raises(PreflightError, match="do not fit b.x"):
        migrate(source, target, "a.x,b.x", skip_schema=True)
    report = migrate(source, target, "a.x,b.x", skip_schema=True, strict=False)
    assert collect_statuses(report) == {"a.x": "appended", "b.x": "mismatch"}
    assert (read_ids(target, AX), read_ids(target, BX)) == ([1, 1, 2, 9], [])
    assert (
        target.collections()[AX].index_defs
        == target.collections()[AX].alias_names
        == ()
    )


def test_generated_keys_do_not_overwrite_another_field(source, target):
    text_key_fields = tuple(
        replace(f, is_primary=f.field_name == "text") for f in FIELDS
    )
    populate_store(target, [collection("a.y", field_defs=text_key_fields)], [])
    with pytest.raises(PreflightError, match="do not fit a.y"):
        migrate(source, target, "a.y", skip_schema=True)


def test_add_missing_indexes_is_idempotent(source, target):
    migrate(source, target, "a.x", skip_index=True)
    assert add_missing_indexes(source, target) == {AX: [INDEX]}
    assert add_missing_indexes(source, reopen_store(target)) == {AX: []}


def test_verify_definitions_reports_all_differences(spark, target):
    def make_index(name, **params):
        return Index(name, "vec", "FLAT", "L2", params)

    source_def = collection(
        props={"k": None},
        alias_names=("main",),
        index_defs=(make_index("i", a="1", b="2"), make_index("j")),
    )
    indexes = (make_index("j", a="1"), make_index("i", b="2", a="1"))
    target_def = collection(
        field_defs=WIDER_VECTOR_FIELDS[::-1], num_shards=2, index_defs=indexes
    )
    populate_store(target, [target_def], [Item(1, partition_name="p")])
    diff_df = verify_definitions(MemorySource(spark, [source_def]), target, [AX])
    assert sorted(row[2:] for row in diff_df.collect()) == [
        ("alias", "main", "present", "true", "false"),
        ("field", "vec", "dim", "2", "3"),
        ("index", "j", "params.a", None, "1"),
        ("partition", "p", "present", "false", "true"),
        ("property", "k", "present", "true", "false"),
        ("setting", "num_shards", "value", "1", "2"),
    ]


def test_replace_drops_only_selected_collections(source, target):
    populate_store(
        target, [collection("a.x"), collection("b.x")], [Item(8), Item(9, db_name="b")]
    )
    report = migrate(source, target, "a.*", if_exists="replace")
    assert collect_statuses(report) == {"a.x": "replaced", "a.y": "created"}
    assert (read_ids(target, AX), read_ids(target, BX)) == ([1, 1, 2], [9])


def test_merge_unions_rows_and_aliases(source, target):
    migrate(source, target, "a.x,b.x", target_db="t", merge=True)
    assert read_ids(target, Name("t", "x")) == [1, 1, 2, 4]
    assert target.collections()[Name("t", "x")].alias_names == ("main", "latest")
    assert target.databases() == {"t": {}}


def test_cutover_renames_and_verifies_collections_with_same_name(
    source, target, tmp_path
):
    def add_db_prefix(original):
        return replace(
            original, collection_name=f"{original.db_name}_{original.collection_name}"
        )

    options = {
        "target_db": "t",
        "redefine": add_db_prefix,
        "report_dir": str(tmp_path / "reports"),
    }
    report = cut_over(source, target, "a.x,b.x", **options)
    assert collect_statuses(report) == {"t.a_x": "loaded", "t.b_x": "loaded"}
    assert (read_ids(target, Name("t", "a_x")), read_ids(target, Name("t", "b_x"))) == (
        [1, 1, 2],
        [4],
    )


def test_new_partition_key_writes_one_file_per_bucket(target):
    populate_store(
        target,
        [collection()],
        [Item(i, partition_name=f"p{i % 5}") for i in range(100)],
    )
    migrate(
        target,
        target,
        target_db="t",
        redefine=lambda original: original.with_partition_key("id", 2),
    )
    assert read_ids(target, Name("t", "x")) == list(range(100))
    assert len(target.table(Name("t", "x")).inputFiles()) == 2
    with pytest.raises(ValueError, match="buckets by missing"):
        collection().with_partition_key("missing", 2)


def test_partitions_can_be_migrated_incrementally(source, target):
    migrate(source, target, "a.x", partitions=["p"])
    assert read_ids(target, AX) == [2]
    with pytest.raises(PreflightError, match="exists"):
        migrate(source, target, "a.x", if_exists="resume")
    migrate(source, target, "a.x", partitions=["_default"], skip_schema=True)
    assert read_ids(target, AX) == [1, 1, 2]


def test_resumes_failed_run_without_data_loss_or_duplicates(
    source, target, monkeypatch
):
    read = source.read
    with monkeypatch.context() as patched, pytest.raises(PySparkException):
        # Inject a failure into the second collection's write.
        failing_filter = F.expr(
            "assert_true(id != 3 OR spark_partition_id() < 0) IS NULL"
        )
        patched.setattr(
            source,
            "read",
            lambda group: read(group).repartition(2).where(failing_filter),
        )
        migrate(source, target, collections_per_job=1, parallel_jobs=1)
    assert (read_ids(target, AX), read_ids(target, AY), read_ids(target, BX)) == (
        [1, 1, 2],
        [],
        [],
    )

    report = migrate(source, reopen_store(target), if_exists="resume")
    assert [row.finished_in for row in report.collect()] == [1, 2, 2, 2]
    rerun_report = migrate(source, reopen_store(target), if_exists="resume")
    assert set(collect_statuses(rerun_report).values()) == {"done_before"}
    assert (read_ids(target, AX), len(read_ids(target, AY)), read_ids(target, BX)) == (
        [1, 1, 2],
        2,
        [4],
    )


def test_resume_rejects_collection_created_outside_migration(source, target):
    populate_store(target, [collection()], [])
    with pytest.raises(PreflightError, match="a.x exists"):
        migrate(source, target, if_exists="resume")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_discovers_tables_in_folder(spark, target, tmp_path, file_format):
    df = spark.sql(
        "SELECT * FROM VALUES (1L, 'a'), (1L, 'a'), (NULL, NULL) AS t(id, text)"
    )
    df.write.save(str(tmp_path / "tables" / f"t.{file_format}"), file_format)
    migrate(TableFolder(spark, tmp_path / "tables", file_format=file_format), target)
    target_df = target.table(Name("default", "t"))
    assert target_df.dtypes[3:] == df.dtypes
    assert (
        target_df.count() == 3 and df.exceptAll(target_df.select(df.columns)).isEmpty()
    )


def test_load_maps_names_and_skips_loaded_collections(source, target, caplog):
    migrate(source, target, "a.*", target_db="t")
    target.load(Name("t", "y"))
    report = load_collections(source, target, "a.*", target_db="t")
    assert collect_statuses(report) == {"t.x": "loaded", "t.y": "skipped"}
    assert "Skipped t.y" in caplog.text


def test_load_counts_resident_collections_against_memory_budget(source, target):
    migrate(source, target, "a.*")
    target.load(AY)
    required_bytes = 5 * (len("t") + 2 * 4)
    with pytest.raises(
        PreflightError, match=f"{required_bytes} bytes would be resident"
    ):
        load_collections(source, target, "a.x", memory_budget=required_bytes - 1)
    assert not target.is_loaded(AX)
    load_collections(source, target, "a.x", memory_budget=required_bytes)
    assert target.is_loaded(AX)


def test_load_fails_fast_on_missing_target_collection(source, target, caplog):
    migrate(source, target, "a.x")
    with pytest.raises(StoreError, match="b.x"):
        load_collections(source, target, "b.x,a.x", parallel_jobs=1)
    assert "Could not load b.x" in caplog.text and not target.is_loaded(AX)


def test_cutover_loads_only_verified_collections(spark, source, target, tmp_path):
    populate_store(target, [collection("a.x"), collection("b.x")], [Item(9)])
    report_dir = str(tmp_path / "reports")
    with pytest.raises(VerificationError, match="a.x"):
        cut_over(source, target, "a.x,b.x", report_dir=report_dir, skip_schema=True)
    assert collect_statuses(spark.read.parquet(report_dir)) == {
        "a.x": "differs",
        "b.x": "loaded",
    }
    assert (target.is_loaded(AX), target.is_loaded(BX)) == (False, True)


def test_non_strict_cutover_skips_incompatible_collections(source, target, tmp_path):
    ensure_collections(
        target, [collection("a.x"), collection("b.x", field_defs=FIELDS[:2])]
    )
    options = {
        "report_dir": str(tmp_path / "reports"),
        "skip_schema": True,
        "strict": False,
    }
    assert collect_statuses(cut_over(source, target, "a.x,b.x", **options)) == {
        "a.x": "loaded"
    }


def test_restore_rejects_collection_with_missing_rows(source, target, tmp_path):
    export_dir = tmp_path / "export"
    assert export_json(source, str(export_dir)).row_counts[Name("default", "z")] == 0
    with pytest.raises(StoreError, match="not empty"):
        export_json(source, str(export_dir))
    # Simulate a file being truncated in transit.
    next(export_dir.glob("*/_collection=a.x/part-*")).write_text("")
    with pytest.raises(VerificationError, match="a.x has . of 3 rows"):
        restore_json(str(export_dir), target)
    assert AX not in target.collections() and read_ids(target, AY) == [3, 3]


def test_treats_overlapping_catalog_prefixes_as_same_store(spark, tmp_path):
    outer_store, nested_store = (
        SparkTables(spark, prefix, str(tmp_path)) for prefix in ("lap_", "lap_over_")
    )
    populate_store(outer_store, [collection("over_a.x")], [Item(1, db_name="over_a")])
    with pytest.raises(PreflightError, match="onto itself"):
        migrate(outer_store, nested_store, target_db="a", if_exists="replace")
    assert outer_store.read(outer_store.groups()[0]).count() == 1


def test_cutover_reads_and_verifies_only_selected_partitions(spark, target, tmp_path):
    source = FolderStore(spark, tmp_path / "source")
    populate_store(source, [collection()], ITEMS)
    # Corrupt the files of the other partition so that reading them would fail.
    for file in tmp_path.glob("source/**/_partition=_default/*.parquet"):
        file.write_bytes(b"ruined")
    report = cut_over(
        source, target, partitions=["p"], report_dir=str(tmp_path / "reports")
    )
    assert report.select("n_source", "n_target", "status").collect() == [
        (1, 1, "loaded")
    ]


def test_cutover_with_keep_keys_verifies_primary_keys(
    source, target, tmp_path, monkeypatch
):
    def append_with_offset_ids(group, df, **kwargs):
        return FolderStore.append(
            target, group, df.withColumn("id", F.col("id") + 1), **kwargs
        )

    monkeypatch.setattr(target, "append", append_with_offset_ids)
    with pytest.raises(VerificationError, match="a.y"):
        cut_over(
            source, target, "a.y", keep_keys=True, report_dir=str(tmp_path / "reports")
        )


def test_metadata_limit_applies_only_to_selected_collections(
    spark, data_dir, target, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_METADATA_ROWS", 10)
    source = Snapshot(spark, data_dir)
    assert migrate(source, target, "faq,media.*", dry_run=True).count() > 1
    with pytest.raises(StoreError, match="more than 10 collections"):
        migrate(source, target, dry_run=True)


def test_generated_fields_are_computed_by_target_and_not_compared(
    source, target, tmp_path
):
    generated_exprs = {"text": "concat(coalesce(text, 'no'), id)"}
    options = {"redefine": lambda original: original.with_generated(generated_exprs)}
    cut_over(source, target, "a.x", report_dir=str(tmp_path / "reports"), **options)
    assert sorted(item.text for item in collect_items(target.table(AX))) == [
        "no1",
        "no1",
        "no2",
    ]
    target_def = reopen_store(target).collections()[AX]
    assert (target_def.generated, target_def.index_defs) == (generated_exprs, (INDEX,))
    with pytest.raises(ValueError, match="cannot generate id"):
        target_def.with_generated({"id": "1"})
