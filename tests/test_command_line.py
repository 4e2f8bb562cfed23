"""End-to-end tests for the CLI and text formats using real files."""

import pytest
from pyspark.errors import PySparkException

from pannier import cli, read_transactions
from pannier.jobs.exports import build_pattern_lookup
from pannier.plans.__main__ import main as run_report
from pannier.sources.stored import StoredTable
from pannier.sources.text import PLAIN_FORMAT, TUPLE_FORMAT, read_patterns


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(text, method, *options, splitter=" ", listing="No"):
        (tmp_path / "input.txt").write_bytes(text.encode())
        arguments = [
            method,
            "0.5",
            str(tmp_path / "input.txt"),
            splitter,
            "2",
            "3",
            listing,
        ]
        cli.main([*arguments, "--output", str(tmp_path / "out"), *options], spark)

    return run_cli


def read_part_files(output_dir):
    return b"".join(path.read_bytes() for path in output_dir.rglob("part-*"))


def test_reads_mixed_line_endings_and_blank_lines(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"a\r\n\r\nb\rb\n\nc")
    lines_df = read_transactions(spark, str(tmp_path), num_slices=5)
    assert lines_df.rdd.getNumPartitions() == 5
    assert sorted(row["line"] for row in lines_df.collect()) == [
        "",
        "",
        "a",
        "b",
        "b",
        "c",
    ]


def test_integer_items_are_written_as_tuples(run, tmp_path, capsys, caplog):
    run("2 10\n010  +2 2\n3 4\n\n", "parallel")
    assert read_part_files(tmp_path / "out") == b"(10 2,2)\n"
    assert capsys.readouterr() == ("", "")
    assert caplog.messages == ["mined 4 baskets at a minimum count of 2"]
    with pytest.raises(FileExistsError):
        run("5 6\n", "parallel")
    assert read_part_files(tmp_path / "out") == b"(10 2,2)\n"


def test_string_items_use_plain_format_and_overwrite_output(
    spark, run, tmp_path, capsys
):
    run(",a,\nb,,a\n007,8\n7,8\n", "sequential", splitter=",")
    assert read_part_files(tmp_path / "out") == b" a 2\r\n"
    assert capsys.readouterr().out.startswith("count = 1\noutput = ")
    run("x y\n", "sequential")
    output_path = capsys.readouterr().out.split("output = ")[1].strip()
    assert spark.read.text(output_path).collect() == [("x y 1",)]
    assert read_patterns(spark, str(tmp_path / "out"), PLAIN_FORMAT).collect() == [
        ("x y", 1)
    ]


@pytest.mark.parametrize(
    ("flag", "shown"), [("Yes", "1 2 1\ncount = 1\n"), ("yes", "")]
)
def test_listing_flag_is_case_sensitive(run, capsys, flag, shown):
    run("1 2\n", "parallel", listing=flag)
    assert capsys.readouterr().out == shown


def test_invalid_token_fails_before_writing_output(run, tmp_path):
    with pytest.raises(PySparkException, match="n/a"):
        run("1 2\n1 n/a\n", "parallel")
    assert not (tmp_path / "out").exists()


def test_quarantined_lines_count_as_empty_baskets(spark, run, tmp_path):
    quarantine_path = str(tmp_path / "bad")
    run("1 2\n1 2\n3 4\n3 4 n/a\n", "parallel", "--quarantine", quarantine_path)
    assert read_part_files(tmp_path / "out") == b"(1 2,2)\n"
    assert StoredTable(spark, quarantine_path).read().collect() == [("3 4 n/a", "n/a")]


def test_empty_input_produces_no_patterns(spark, run, tmp_path):
    run("", "parallel")
    assert read_patterns(spark, str(tmp_path / "out"), TUPLE_FORMAT).collect() == []


@pytest.mark.parametrize(
    "arguments",
    [
        "parallel 0.5 in , 2 3",
        "parallel 0.5 in , 2 3 No extra",
        "quick 0.5 in , 2 3 No",
        "parallel 0.5 in , 2 0 No",
        "parallel nan in , 2 3 No",
    ],
)
def test_invalid_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2
    assert "usage: pannier" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("layout", "line"),
    [
        (TUPLE_FORMAT, "1 2 3"),
        (TUPLE_FORMAT, "(1 2,3) "),
        (TUPLE_FORMAT, "(1 x,3)"),
        (PLAIN_FORMAT, "(1 2,3)"),
        (PLAIN_FORMAT, ""),
    ],
)
def test_pattern_lookup_rejects_malformed_lines(spark, tmp_path, layout, line):
    (tmp_path / "part-0").write_text(f"{line}\n")
    with pytest.raises(PySparkException, match="not a"):
        build_pattern_lookup(
            spark, {str(tmp_path / "part-0"): layout}, str(tmp_path / "lookup")
        )


def test_reports_are_listed_with_descriptions(capsys):
    run_report(["list"])
    assert (
        "rules.recommend_for_baskets\n    Up to three products"
        in capsys.readouterr().out
    )


def test_report_is_saved_as_table(spark, odd_dir, tmp_path):
    run_report(
        ["run", "lines.file_thresholds", odd_dir, "--output", str(tmp_path)], spark
    )
    assert ("blank.txt", 1, 5) in StoredTable(spark, str(tmp_path)).read().collect()


def test_report_side_outputs_are_written_under_output_dir(
    spark, odd_dir, tmp_path, capsys
):
    run_report(
        ["run", "lines.parse_id_lines", odd_dir, "--output", str(tmp_path)], spark
    )
    side_output_dir = capsys.readouterr().out.removeprefix("files = ").strip()
    rejected_df = StoredTable(spark, str(tmp_path)).read().filter("status = 'rejected'")
    assert side_output_dir.startswith(str(tmp_path))
    assert (
        StoredTable(spark, f"{side_output_dir}/quarantine").read().count()
        == rejected_df.count()
        > 0
    )
