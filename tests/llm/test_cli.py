import inspect

import pytest

from tests.llm.corpus import collect_by_id, make_documents_df, prose, table
from vecferry.llm.cli import COMMANDS, main


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding ``@`` to the test's temp directory, and read its output."""

    def run_and_read(command_line):
        argv = [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        main(argv)
        return spark.read.parquet(argv[2])

    return run_and_read


@pytest.mark.parametrize("command", COMMANDS.values(), ids=COMMANDS)
def test_cli_arguments_match_operator_signature(command):
    arg_names = [*command.options, *command.tables, *command.folders]
    inspect.signature(command.operator).bind(None, **dict.fromkeys(arg_names))


def test_applies_options_and_refuses_to_overwrite_output(spark, tmp_path, run):
    make_documents_df(spark, [prose(0, 10), f"{prose(0, 10)} end"]).write.parquet(
        f"{tmp_path}/docs"
    )
    deduplicated_df = run("cut-repeats @docs @cut --window-words 10")
    with pytest.raises(SystemExit):
        run("secrets @docs @cut")
    assert collect_by_id(deduplicated_df)[1].text == "end"


def test_reads_additional_input_tables(spark, tmp_path, run):
    sized_docs = table(
        spark, [(1, "web", 10, 1)], "doc_id long, source string, size long, quality int"
    )
    sized_docs.write.parquet(f"{tmp_path}/sized")
    table(spark, [("web", 1)], "source string, weight int").write.parquet(
        f"{tmp_path}/weights"
    )
    assert run("mix @sized @mix --weights @weights --share 2").first().copies == 2


def test_keep_good_preserves_all_columns(spark, tmp_path, run):
    docs = make_documents_df(spark, [prose(0), "too short", None])
    docs.write.parquet(f"{tmp_path}/docs")
    table(spark, [(0, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels"
    )
    filtered_df = run("keep-good @docs @kept --labels @labels --stratum language")
    assert filtered_df.collect() == [collect_by_id(docs)[0]]


def test_reads_archives_from_manifest_or_directory(spark, tmp_path, run):
    pages = table(
        spark, [(1, None, "<p>page</p>")], "page_id long, url string, html string"
    )
    pages.write.parquet(f"{tmp_path}/pages")
    run("archive @pages @list --folder @archives")
    for source in ("list", "archives"):
        assert run(f"unarchive @{source} @from_{source}").first().data == b"<p>page</p>"
