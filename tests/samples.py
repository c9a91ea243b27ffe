"""Small synthetic collections and rows for tests."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from typing import NamedTuple

from tests.comparing import records
from vecferry import Collection, CollectionGroup, Field
from vecferry.jobs.definitions import ensure_collections
from vecferry.runtime.frames import create_local_dataframe
from vecferry.sources import Source

NAN, INF = math.nan, math.inf
START = datetime(2025, 1, 1)

FIELDS = (
    Field("id", "bigint", is_primary=True, is_nullable=False),
    Field("text", "string", max_length=8),
    Field("vec", "array<float>", dim=2),
    Field("at", "timestamp_ntz"),
)


class Item(NamedTuple):
    id: int
    text: str | None = "t"
    vec: tuple | None = (1.0, 2.0)
    at: datetime | None = START
    extra: str | None = None
    db_name: str = "a"
    collection_name: str = "x"
    partition_name: str | None = "_default"

    def content(self, with_id=True):
        """Return a normalized tuple that is identical for rows that should compare as equal."""
        vec = self.vec and tuple(repr(x if x is None else x + 0.0) for x in self.vec)
        key = self.id if with_id else None
        return (
            self.db_name,
            self.collection_name,
            key,
            self.text,
            vec,
            self.at,
            self.extra,
        )


def day(offset):
    return START + timedelta(days=offset)


def collection(name="a.x", **settings):
    settings.setdefault("field_defs", FIELDS)
    return Collection(*name.split("."), **settings)


GROUP = CollectionGroup.of(collection())


def table(spark, items):
    return create_local_dataframe(
        spark, (item._asdict() for item in items), GROUP.schema
    )


def collect_items(df):
    rows = records(df.select(*Item._fields))
    return [
        Item(**r | {"vec": None if r["vec"] is None else tuple(r["vec"])}) for r in rows
    ]


def count_item_contents(items, with_id=True):
    return Counter(item.content(with_id) for item in items)


def random_items(seed, n=150):
    """Generate rows from low-cardinality values so that duplicate keys and rows are common."""
    choice = random.Random(seed).choice
    vectors = [None, (), (0.0, 1.0), (-0.0, 1.0), (NAN, 1.0), (None, 1.0), (1.0, None)]
    return [
        Item(
            choice([-(2**63), -1, 0, 1, 2, 2**53 + 1, choice(range(10, 60))]),
            choice([None, ""]),
            choice(vectors),
            collection_name=choice("xy"),
            partition_name=choice(["_default", "_default", "p"]),
        )
        for _ in range(n)
    ]


class MemorySource(Source):
    def __init__(self, spark, collections, items=(), databases=None):
        super().__init__(spark, "memory")
        self._collections = {c.name: c for c in collections}
        self._databases = databases or {}
        self._items = list(items)

    def databases(self):
        return self._databases

    def collections(self):
        return self._collections

    def read(self, group):
        df = create_local_dataframe(
            self.spark, (item._asdict() for item in self._items), group.schema
        )
        return group.own_rows(df)


def populate_store(target, collections, items):
    group = CollectionGroup.of(*collections)
    ensure_collections(target, group)
    target.append(group, table(target.spark, items))
    return group
