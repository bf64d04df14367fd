import pytest

from statpanel.cli import BAD_INPUT, DONE, REJECTED, main
from statpanel.model import DISTRICT, HIDDEN_VALUE
from tests.building import LABELLED_ARROW_SCHEMA, RAW_ARROW_SCHEMA, row, write

GRP_INDICATOR_NAME = "Валовой региональный продукт"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        return main(list(map(str, args)), spark), capsys.readouterr().out

    return run_cli


@pytest.fixture
def raw(tmp_path):
    observations = [
        row(name=GRP_INDICATOR_NAME, year=year, value=float(year))
        for year in (2001, 2024, 2024)
    ]
    return write(tmp_path / "raw.parquet", observations, RAW_ARROW_SCHEMA.remove(0))


def test_builds_and_validates_release(run, raw, tmp_path):
    path_args = [
        "--processed-dir",
        tmp_path / "p",
        "--samples-dir",
        tmp_path / "s",
        "--report",
        tmp_path / "report.md",
    ]
    assert run("validate", *path_args)[0] == BAD_INPUT
    assert (
        run(
            "build",
            raw,
            *path_args,
            "--codec",
            "snappy",
            "--no-gzip-csv",
            "--sample-size",
            5,
        )[0]
        == DONE
    )
    assert list(tmp_path.glob("s/sample_5.parquet/*.snappy.parquet"))
    exit_code, stdout = run("validate", *path_args, "--sample", "--strict")
    assert exit_code == REJECTED
    assert "Duplicate primary key|warn" in stdout
    assert (
        run(
            "validate",
            *path_args,
            "--sample",
            "--strict",
            "--ignore",
            "Duplicate primary key",
        )[0]
        == DONE
    )


def test_published_release_can_be_queried(run, raw, tmp_path):
    root = tmp_path / "published"
    assert run("info", "--published", root)[0] == BAD_INPUT
    assert run("publish", raw, "--name", "v1", "--to", root)[0] == DONE
    assert GRP_INDICATOR_NAME in run("search", "ВАЛОВОЙ", "--published", root)[1]
    assert run("search", "(", "--published", root)[0] == BAD_INPUT
    assert "|1   |Северная область|2024|" in run("examples", "--published", root)[1]
    assert (
        run("audit", "--published", root, "--findings", tmp_path / "findings")[0]
        == DONE
    )
    assert "Full dataset|true" in run("info", "--published", root)[1]


def test_quick_start_reports_input_summary_sample_yearly_wages_and_section_ranks(
    run, tmp_path
):
    wage_fields = {
        "name": "Среднемесячная заработная плата",
        "level": DISTRICT,
        "place": "Округ",
        "section": "Труд",
    }
    wage_rows = [
        row(year=2015, value=10.0, **wage_fields),
        row(year=2017, value=12.0, **wage_fields),
    ]
    observations = [*wage_rows, row(), row(value=HIDDEN_VALUE)]
    path_args = ["--processed-dir", tmp_path / "p", "--samples-dir", tmp_path / "s"]
    stdout = run(
        "process",
        write(tmp_path / "wages.parquet", observations),
        *path_args,
        "--sample-size",
        7,
    )[1]
    assert stdout == "Read 4 rows of 14 columns\nok: 3\nhidden: 1\n"
    assert "sample_7" in run("info", *path_args)[1]
    examples = run("examples", *path_args)[1].replace(" ", "")
    assert "|object_name|y2015|y2017|" in examples and "|Округ|10.0|12.0|" in examples
    assert "|Труд|2|1|\n|Население|1|2|" in examples


def test_findings_command_rejects_table_with_failing_sender(run, tmp_path):
    for status, exit_code in (("ok", DONE), ("fine", REJECTED)):
        table_path = write(
            tmp_path / f"{status}.parquet", [row(status=status)], LABELLED_ARROW_SCHEMA
        )
        assert (
            run("findings", table_path, "--report", tmp_path / "findings.md")[0]
            == exit_code
        )


def test_query_writes_output_and_rejects_existing_directory(
    run, spark, ordinary_dir, tmp_path
):
    command = ["query", "top_latest_first", ordinary_dir, "--output", tmp_path / "top"]
    assert [run(*command)[0] for _ in range(2)] == [DONE, BAD_INPUT]
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10
