"""Tests for copying a file source in chunks and resuming an interrupted copy."""

from pathlib import Path

import pytest

from tests.samples import (
    Item,
    MemorySource,
    collection,
    populate_store,
    collect_items,
    table,
)
from vecferry import (
    FolderStore,
    Name,
    PreflightError,
    Snapshot,
    StoreError,
    TableFolder,
    migrate,
)
from vecferry.catalog import DATABASES_SCHEMA, PLACEMENT_COLUMNS
from vecferry.jobs.export import export_json
from vecferry.queries.rehearsal import reopen_store
from vecferry.runtime.frames import create_local_dataframe

X = Name("a", "x")
ITEMS = [Item(i // 2) for i in range(120)]


def folder_store(spark, folder):
    store = FolderStore(spark, folder / "with space")
    group = populate_store(store, [collection()], [Item(-1)])
    store.edit(
        group, table(spark, ITEMS), store.read(group, located=True), batch_size=2
    )
    return store


def json_export(spark, folder):
    return export_json(folder_store(spark, folder), str(folder / "export"))


def snapshot(spark, folder):
    definitions = MemorySource(spark, [collection()]).definitions_table()
    definitions.write.parquet(f"{folder}/source_collections.parquet")
    create_local_dataframe(spark, [], DATABASES_SCHEMA).write.parquet(
        f"{folder}/source_databases.parquet"
    )
    table(spark, ITEMS).write.option("maxRecordsPerFile", 2).parquet(
        f"{folder}/rows.parquet"
    )
    return Snapshot(spark, str(folder), row_table="rows")


def table_folder(spark, folder):
    df = table(spark, ITEMS).drop(*PLACEMENT_COLUMNS)
    df.write.option("maxRecordsPerFile", 2).parquet(f"{folder}/x.parquet")
    return TableFolder(spark, folder, {"a": ["x"]})


@pytest.mark.parametrize(
    "make_source", [folder_store, json_export, snapshot, table_folder]
)
def test_chunked_migration_copies_each_row_once(spark, target, tmp_path, make_source):
    report = migrate(make_source(spark, tmp_path), target, portions=3)
    assert report.first().rows_copied == len(ITEMS)
    assert sorted(collect_items(target.table(X))) == ITEMS


def test_chunk_reads_only_its_own_files(spark, tmp_path):
    source = snapshot(spark, tmp_path)
    first_chunk_df = source.in_portions(3)[0].read(source.group([X]))
    chunk_files = {
        row.file_name for row in first_chunk_df.select("_metadata.file_name").collect()
    }
    # Deliberately corrupt all other files so that reading any of them would fail.
    for file in Path(tmp_path, "rows.parquet").glob("part-*"):
        if file.name not in chunk_files:
            file.write_bytes(b"ruined")
    assert 0 < len(first_chunk_df.collect()) < len(ITEMS)


def test_resume_copies_only_remaining_chunks(spark, target, tmp_path, monkeypatch):
    source = folder_store(spark, tmp_path)
    original_append = target.append

    def append_then_interrupt(*args, **kwargs):
        original_append(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(target, "append", append_then_interrupt)
    with pytest.raises(InterruptedError):
        migrate(source, target, portions=3)
    n_copied = target.table(X).count()
    assert 0 < n_copied < len(ITEMS)

    for skip_schema in (False, True):
        with pytest.raises(PreflightError, match="a.x exists"):
            migrate(
                source,
                reopen_store(target),
                if_exists="resume",
                skip_schema=skip_schema,
            )
    report = migrate(
        source, reopen_store(target), if_exists="resume", portions=3
    ).first()
    assert (report.rows_copied, report.finished_in) == (len(ITEMS) - n_copied, 2)
    assert sorted(collect_items(reopen_store(target).table(X))) == ITEMS


def test_chunked_migration_rejects_non_file_source(spark, target):
    with pytest.raises(StoreError, match="cannot be read in portions"):
        migrate(MemorySource(spark, [collection()]), target, portions=2)
    assert target.collections() == {}
