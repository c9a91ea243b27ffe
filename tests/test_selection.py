import itertools
from collections import defaultdict

import pytest

from tests.samples import MemorySource, collection
from vecferry import Name, SelectionError
from vecferry.jobs.inventory import count_rows
from vecferry.plans.requests import resolve_requests, validate_requests
from vecferry.plans.selection import select_collections
from vecferry.runtime.frames import create_local_dataframe

COLLECTION_NAMES = ["a.x", "a.y", "b.x", "default.events"]


def select(include, skip=""):
    available = [Name(*name.split(".")) for name in COLLECTION_NAMES]
    return list(map(str, select_collections(available, include, skip)))


@pytest.mark.parametrize(
    ("include", "skip", "expected"),
    [
        ("*", "", COLLECTION_NAMES),
        ("a.*", "", ["a.x", "a.y"]),
        ("b.x,\ta.x ", "", ["b.x", "a.x"]),
        ("events", "", ["default.events"]),
        ("a.x.,,", "", ["a.x"]),
        ("a.*,a.x", "", ["a.x", "a.y"]),
        ("empty.*", "", []),
        ("*", " a.x,b.x ", ["a.y", "default.events"]),
        ("a.x,a.gone", "a.gone", ["a.x"]),
    ],
)
def test_selection(include, skip, expected, caplog):
    assert select(include, skip) == expected
    assert not caplog.records


@pytest.mark.parametrize(
    ("include", "skip"), [("*", "events"), ("*", "a.*"), ("*", "A.x"), ("*,a.x", "a.x")]
)
def test_skip_entry_with_no_effect_is_logged(include, skip, caplog):
    assert select(include, skip) == COLLECTION_NAMES
    assert repr(skip) in caplog.text


@pytest.mark.parametrize(
    "include", ["", " ", ",a.x", "a.x,,b.x", "a.", ".", "a.b.c", "a..x"]
)
def test_malformed_selections_are_rejected(include):
    with pytest.raises(SelectionError, match="malformed|blank"):
        select(include)


def test_all_unknown_names_are_reported_at_once():
    with pytest.raises(SelectionError, match=r"\*\.x, A\.x, default\.event\*"):
        select("a.x,A.x,event*,*.x")


def test_request_dry_run_matches_job_selection(spark):
    tokens = [
        "*",
        "a.*",
        " a.x",
        "a.x.",
        "events",
        "",
        " ",
        ".x",
        "a.",
        "*.*",
        "a.b.c",
        "*.",
    ]
    includes = [",".join(pair) for pair in itertools.product(tokens, repeat=2)] + tokens
    selections = list(
        itertools.product(includes, ["", "a.x", "b.x, a.x", "a.x,a.x", "events,*"])
    )
    requests_df = create_local_dataframe(
        spark,
        [(request_id, *selection) for request_id, selection in enumerate(selections)],
        "request_id bigint, include_list string, skip_list string, target_db string,"
        " source_uri string, target_uri string, batch_size string",
    )
    source = MemorySource(spark, map(collection, COLLECTION_NAMES))
    rejected_ids = {
        row.request_id
        for row in validate_requests(requests_df).collect()
        if row.bad_selection
    }
    resolved = defaultdict(list)
    for row in resolve_requests(
        requests_df, source.definitions_table(), count_rows(source)
    ).collect():
        resolved[row.request_id].append(f"{row.db_name}.{row.collection_name}")
        if row.n_rows is None:
            rejected_ids.add(row.request_id)

    for request_id, selection in enumerate(selections):
        if request_id in rejected_ids:
            with pytest.raises(SelectionError):
                select(*selection)
        else:
            assert sorted(select(*selection)) == sorted(resolved[request_id]), selection
