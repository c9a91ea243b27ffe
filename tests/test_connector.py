"""Test server-to-server migration using a fake connector that stores its requests in files."""

import json
import sys
import uuid
from dataclasses import replace
from itertools import islice
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter
from pyspark.sql.datasource import WriterCommitMessage as Done

from tests.samples import Item, MemorySource, collection
from vecferry import (
    Collection,
    ConnectorStore,
    Field,
    Index,
    Name,
    PreflightError,
    StoreError,
    load_collections,
    migrate,
)
from vecferry.jobs.definitions import add_missing_indexes
from vecferry.jobs.verify import require_matching_fingerprints

# Dummy credential for tests.
TOKEN = "user:not-a-secret"
FIELDS = (Field("id", "bigint", is_primary=True), Field("vec", "array<float>", dim=1))
COLUMNS = {"id": "bigint", "vec": "array<float>"}


class RecordingWriter(DataSourceReader, DataSourceWriter):
    def __init__(self, options):
        if options["token"] != TOKEN:
            raise PermissionError("wrong token")
        self.folder = Path(options["uri"], options["database"], options["collection"])
        self.batch_size = int(options["batchsize"])

    def read(self, partition):
        for request_file in self.folder.glob("*.json"):
            yield from (
                (row.get("id"), row["vec"])
                for row in json.loads(request_file.read_text())
            )

    def write(self, iterator):
        self.folder.mkdir(parents=True, exist_ok=True)
        while batch := [row.asDict() for row in islice(iterator, self.batch_size)]:
            (self.folder / f"{uuid.uuid4()}.json").write_text(json.dumps(batch))
        return Done()


class FileConnector(DataSource):
    def schema(self):
        return "id bigint, vec array<float>"

    def reader(self, schema):
        return RecordingWriter(self.options)

    def writer(self, schema, overwrite):
        return RecordingWriter(self.options)


class FakeAdmin:
    def __init__(self, databases=(), collections=()):
        self.known_databases = dict(databases)
        self.loaded = set()
        self.known = {collection.name: collection for collection in collections}

    def databases(self):
        return self.known_databases

    def collections(self):
        return self.known.values()

    def create_database(self, db_name, props):
        self.known_databases[db_name] = props

    def create_collection(self, collection):
        self.known[collection.name] = collection

    def create_index(self, name, index):
        self.known[name] = replace(self.known[name], index_defs=(index,))

    def is_loaded(self, name):
        return name in self.loaded

    def load(self, name):
        self.loaded.add(name)


@pytest.fixture
def source(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FileConnector)
    explicit_id_def = Collection(
        "a", "kept", FIELDS, index_defs=(Index("i", "vec"),), columns=COLUMNS
    )
    auto_id_def = Collection("a", "assigned", FIELDS, auto_id=True, columns=COLUMNS)
    for name in ("kept", "assigned"):
        folder = tmp_path / "old" / "a" / name
        folder.mkdir(parents=True)
        (folder / "0.json").write_text(
            json.dumps([{"id": i, "vec": [i / 2]} for i in range(5)])
        )
    admin = FakeAdmin({"a": {"owner": "me"}}, [explicit_id_def, auto_id_def])
    return ConnectorStore(spark, "FileConnector", str(tmp_path / "old"), TOKEN, admin)


def test_migrates_collections_between_servers_in_batches(spark, source, tmp_path):
    admin = FakeAdmin()
    target = ConnectorStore(spark, "FileConnector", str(tmp_path / "new"), TOKEN, admin)
    report = migrate(source, target, batch_size=2, skip_index=True)
    assert [row.rows_copied for row in report.collect()] == [5, 5]
    for name, expected_columns in (("kept", {"id", "vec"}), ("assigned", {"vec"})):
        requests = [
            json.loads(file.read_text()) for file in tmp_path.glob(f"new/a/{name}/*")
        ]
        assert sorted(map(len, requests)) == [1, 2, 2]
        assert all(
            row.keys() == expected_columns for request in requests for row in request
        )

    add_missing_indexes(source, target)
    assert (target.databases(), target.collections()) == (
        source.databases(),
        source.collections(),
    )
    load_collections(source, target, "a.kept")
    assert admin.loaded == {Name("a", "kept")}
    with pytest.raises(StoreError, match="no record of progress"):
        migrate(source, target, if_exists="resume")


def test_each_server_uses_its_own_token(spark, source, tmp_path):
    target = ConnectorStore(
        spark, "FileConnector", str(tmp_path / "new"), "other", FakeAdmin()
    )
    with pytest.raises(PySparkException, match="wrong token"):
        migrate(source, target, "a.kept")


def test_supports_custom_connector_options_and_max_writers(spark, tmp_path):
    options = {"path": "$uri/$database/$collection", "maxRecordsPerFile": "$batchsize"}
    target = ConnectorStore(
        spark, "parquet", str(tmp_path), TOKEN, FakeAdmin(), options, max_writers=1
    )
    source = MemorySource(spark, [collection("a.x")], map(Item, range(10)))
    migrate(source, target, batch_size=4)
    assert len(list(tmp_path.glob("a/x/*.parquet"))) == 3
    require_matching_fingerprints(source, target, [Name("a", "x")])


@pytest.mark.parametrize("options", [{"skip_schema": True}, {"if_exists": "replace"}])
@pytest.mark.parametrize(
    ("address", "respelled"),
    [
        ("/data/srv", "/data/srv/"),
        ("http://Db.Example:19530", "tcp://me@db.example.:19530/"),
        ("https://db.example", "db.example:443/x/.."),
        ("localhost:19530", "http://127.0.0.1:19530"),
    ],
)
def test_rejects_target_uri_equivalent_to_source(spark, options, address, respelled):
    # The admin has no drop method and the connector does not exist, so any attempted write would fail.
    admin = FakeAdmin(collections=[collection()])
    stores = (
        ConnectorStore(spark, "none", uri, TOKEN, admin) for uri in (address, respelled)
    )
    with pytest.raises(PreflightError, match="onto itself"):
        migrate(*stores, **options)


def test_treats_different_ports_as_different_servers(spark):
    admin = FakeAdmin(collections=[collection()])
    stores = (
        ConnectorStore(spark, "none", f"localhost:{port}", TOKEN, admin)
        for port in (1, 2)
    )
    assert migrate(*stores, skip_schema=True, dry_run=True).count() == 1


def test_rejects_partition_filter_on_connector_source(source, target):
    with pytest.raises(PreflightError, match="which partition"):
        migrate(source, target, partitions=["p"])
    assert not target.collections()


def test_omits_generated_fields_from_write_requests(spark, source, tmp_path):
    target = ConnectorStore(
        spark, "FileConnector", str(tmp_path / "new"), TOKEN, FakeAdmin()
    )
    migrate(
        source,
        target,
        "a.kept",
        redefine=lambda c: c.with_generated({"vec": "array(id)"}),
    )
    (request_file,) = tmp_path.glob("new/a/kept/*")
    assert json.loads(request_file.read_text()) == [{"id": i} for i in range(5)]
