import pytest

from tests.samples import Item, collection, populate_store, collect_items, table
from vecferry import FolderStore, Name
from vecferry.cli import main


@pytest.fixture
def source(spark, tmp_path):
    store = FolderStore(spark, tmp_path / "source")
    populate_store(store, [collection("a.x"), collection("a.y")], [Item(1), Item(2)])
    return store


def test_stale_target_is_detected_and_synced(spark, source, tmp_path, capsys):
    target_dir = str(tmp_path / "target")
    args = [
        "--source",
        source.uri,
        "--target",
        target_dir,
        "--skip",
        "a.y",
        "--target-db",
        "t",
    ]
    assert main(["migrate", *args, "--dry-run"]) == 0
    assert main(["verify", *args, "--by", "counts"]) == 1
    assert main(["migrate", *args, "--batch-size", "1", "--skip-index"]) == 0
    assert "created" in capsys.readouterr().out
    assert main(["migrate", *args]) == 1

    source.append(
        source.group([Name("a", "x")]), table(spark, map(Item, range(3, 702)))
    )
    verify_commands = [
        ["verify", *args, "--by", mode] for mode in ("counts", "fingerprints", "rows")
    ]
    assert [main(command) for command in verify_commands] == [1, 1, 1]
    capsys.readouterr()
    assert main(["diff", "keys", *args]) == 1
    stdout = capsys.readouterr().out
    assert stdout.count("\tmissing\t") == 699 and stdout.endswith("699 differences\n")
    assert main(["sync", "upsert", *args, "--time-column", "at"]) == 0
    assert main(["compact", "--target", target_dir]) == 0
    assert [main(command) for command in verify_commands] == [0, 0, 0]
    assert main(["index", *args]) == main(["verify", *args, "--by", "definitions"]) == 0
    assert main(["diff", "keys", *args]) == 0


def test_does_not_load_when_load_state_is_not_persistent(
    source, tmp_path, capsys, caplog
):
    args = ["--source", source.uri, "--target", str(tmp_path / "target")]
    assert main(["cutover", *args, "--report-dir", str(tmp_path / "reports")]) == 0
    assert "verified" in capsys.readouterr().out
    assert main(["load", *args]) == 1 and "only until this command ends" in caplog.text


def test_repeated_refresh_points_alias_to_latest_copy(spark, source, target):
    populate_store(target, [collection(alias_names=("main",))], [])
    args = [
        "refresh",
        "--source",
        source.uri,
        "--target",
        target.uri,
        "--include",
        "a.x",
    ]
    assert main([*args, "--suffix", "_1"]) == 0
    assert main([*args, "--suffix", "_2", "--old-suffix", "_1"]) == 0
    assert FolderStore(spark, target.uri).resolve_alias("a", "main") == Name("a", "x_2")


def test_export_restore_and_inspect(spark, source, tmp_path):
    export_dir, target_dir, output_dir = (
        str(tmp_path / name) for name in ("export", "new", "report")
    )
    assert main(["export", export_dir, "--source", source.uri]) == 0
    assert main(["restore", export_dir, "--target", target_dir]) == 0
    restored_df = FolderStore(spark, target_dir).table(Name("a", "x"))
    assert sorted(collect_items(restored_df)) == [Item(1), Item(2)]
    fingerprint_dirs = [str(tmp_path / name) for name in ("old_prints", "new_prints")]
    for store_uri, report_dir in zip((source.uri, target_dir), fingerprint_dirs):
        assert (
            main(
                [
                    "inspect",
                    "fingerprints",
                    "--source",
                    store_uri,
                    "--output",
                    report_dir,
                ]
            )
            == 0
        )
    assert spark.read.parquet(*fingerprint_dirs).distinct().count() == 2
    assert (
        main(["inspect", "counts", "--source", target_dir, "--output", output_dir]) == 0
    )
    assert spark.read.parquet(output_dir).where("grain = 'total'").first()[3:] == (
        2,
        1,
        2,
    )


def test_malformed_json_and_invalid_rows_are_quarantined(
    spark, source, tmp_path, capsys
):
    # Synthetic input; the second line is intentionally malformed.
    lines = ['{"id":3,"vec":[1,2],"text":"much too long"}', '{"id":4']
    (tmp_path / "lines.json").write_text("\n".join(lines))
    import_args = [
        "import",
        str(tmp_path / "lines.json"),
        "a.x",
        "--fields",
        "text",
        "vec",
    ]
    assert (
        main(
            [*import_args, "--target", source.uri, "--quarantine", str(tmp_path / "q1")]
        )
        == 0
    )
    assert "bad_json" in capsys.readouterr().out

    args = ["--source", source.uri, "--target", str(tmp_path / "target")]
    assert main(["define", *args]) == 0
    assert main(["adapt", *args, "--quarantine", str(tmp_path / "q2")]) == 0
    assert "too_long" in capsys.readouterr().out


def test_follow_applies_row_and_change_streams(spark, source, tmp_path, capsys):
    def prepare_stream(kind, df):
        input_dir = str(tmp_path / kind)
        df.write.parquet(input_dir)
        return [input_dir, "--state-dir", f"{input_dir}-state", "--time-column", "at"]

    rows_df = table(spark, [Item(3)])
    changes_df = table(spark, [Item(1)]).selectExpr(
        "*", "7L AS change_id", "'delete' AS change_kind", "at AS logged_at"
    )
    for kind, input_df in (("rows", rows_df), ("changes", changes_df)):
        assert (
            main(
                [
                    "follow",
                    kind,
                    *prepare_stream(kind, input_df),
                    "--target",
                    source.uri,
                ]
            )
            == 0
        )
    stored_df = FolderStore(spark, source.uri).table(Name("a", "x"))
    assert sorted(collect_items(stored_df)) == [Item(2), Item(3)]
    assert main(["lag", *prepare_stream("lag", changes_df)]) == 0
    assert "2025-01-01 00:00:00" in capsys.readouterr().out


@pytest.mark.parametrize(
    "wrong", [["--batch-size", "0"], ["--batch-size", "1k"], ["--unknown"]]
)
def test_invalid_options_are_rejected(wrong):
    with pytest.raises(SystemExit, match="2"):
        main(["migrate", "--source", "s", "--target", "t", *wrong])
