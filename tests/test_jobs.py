import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from statpanel.jobs import maintain, publish
from statpanel.jobs.audit import audit
from statpanel.jobs.explore import search_catalogue, run_standard_analyses
from statpanel.jobs.intake import load_records, quarantine_rows, write_sender_report
from statpanel.jobs.migrate import migrate_release
from statpanel.jobs.process import InputSummary, ProcessOptions, process, store_labelled
from statpanel.jobs.validate import validate, validate_path, validate_stored
from statpanel.model import HIDDEN_VALUE, LABELLED_COLUMNS, OBSERVATION_COLUMNS
from statpanel.operators.checks import ReleaseExpectations
from statpanel.operators.identity import Release
from statpanel.sources.layout import FULL, Layout, build_inventory
from statpanel.sources.versions import VersionedFolder
from tests.building import (
    LABELLED_ARROW_SCHEMA,
    NAN,
    RAW_ARROW_SCHEMA,
    columns,
    frame,
    row,
    write,
)
from tests.comparing import rows

SMALL_SAMPLE = ProcessOptions(sample_size=3)


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def read_csv_lines(directory):
    return [
        line
        for part in sorted(Path(directory).glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def stop(*_, **__):
    raise InterruptedError


def test_process_writes_sorted_dimensions_and_truncated_preview(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    code_sections = [("K2", "А"), (None, "Б"), ("K1", "Б"), ("K1", "Б")]
    observations = [
        row(code=code, section=section, name="я" * 61)
        for code, section in code_sections
    ]
    result = process(
        spark,
        write(tmp_path / "raw.parquet", observations),
        layout,
        ProcessOptions(3, gzip_csv=False),
    )
    assert len(result.written) == 10
    assert not Path(layout.path(FULL, "csv_gz")).exists()
    codes = [
        line.split(";")[0] for line in read_csv_lines(layout.path("catalogue", "csv"))
    ]
    assert codes == ["indicator_code", "K1", "K2", ""]
    assert read_csv_lines(layout.path("sections", "csv"))[1:] == [
        "Б;2;1;2020;2020;1.0",
        "А;1;1;2020;2020;1.0",
    ]
    sample, preview = (
        read_csv_lines(layout.path(name, "csv"))
        for name in ("sample_3", "sample_3_preview")
    )
    assert len(sample) == 4
    assert preview == [line.replace("я" * 61, "я" * 60) for line in sample]


def test_resume_writes_only_incomplete_corrupt_or_stale_outputs(
    spark, tmp_path, caplog
):
    layout = Layout.under(f"{tmp_path}/out")
    raw_path = write(tmp_path / "raw.parquet", [row(), row()])

    def resume(options=SMALL_SAMPLE):
        written = process(spark, raw_path, layout, options, resume=True).written
        return {(output.role, output.file_format) for output in written}

    with pytest.raises(InterruptedError):
        process(spark, raw_path, layout, SMALL_SAMPLE, after_step=stop)
    full_table_mtimes = get_data_file_mtimes(layout.processed_dir)
    assert len(resume()) == 10
    assert get_data_file_mtimes(layout.path(FULL)) == full_table_mtimes

    completed_mtimes = get_data_file_mtimes(tmp_path)
    assert not resume()
    assert get_data_file_mtimes(tmp_path) == completed_mtimes

    next(iter(get_data_file_mtimes(layout.path("objects", "csv")))).write_text("")
    assert resume() == {("objects", "parquet"), ("objects", "csv")}
    assert {role for role, _ in resume(ProcessOptions(sample_size=3, seed=1))} == {
        "sample",
        "preview",
    }

    write(tmp_path / "raw.parquet", [row(code="K2")])
    assert len(resume(ProcessOptions(sample_size=3, gzip_csv=False))) == 10
    assert "full.csv.gz, which may hold an earlier release" in caplog.text
    assert resume() == {(FULL, "csv_gz")}
    assert rows(layout.read(spark, "catalogue"), "indicator_code") == [("K2",)]


def test_stale_outputs_from_previous_input_are_ignored(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    report_path = f"{tmp_path}/report.md"
    valid_path = write(
        tmp_path / "good.parquet",
        [row(value=HIDDEN_VALUE), row(), row(value=HIDDEN_VALUE)],
    )
    invalid_path = write(tmp_path / "bad.parquet", [row(value=None)])
    assert process(spark, valid_path, layout, SMALL_SAMPLE).summary == InputSummary(
        3, 14, {"hidden": 2, "ok": 1}
    )
    with pytest.raises(InterruptedError):
        process(
            spark, invalid_path, layout, ProcessOptions(sample_size=5), after_step=stop
        )
    assert rows(build_inventory(spark, layout).filter("present"), "name") == [(FULL,)]
    assert (
        process(
            spark, invalid_path, layout, ProcessOptions(sample_size=5), resume=True
        ).summary
        is None
    )
    assert not validate_stored(
        spark, layout, report_path, ReleaseExpectations(sample_mode=True)
    ).passed
    assert Path(layout.path("sample_3")).exists()


def test_audit_detects_stale_entries_without_modifying_outputs(spark, tmp_path):
    layout = Layout.under(f"{tmp_path}/out")
    findings_path = f"{tmp_path}/findings"
    unchanged = [row(value=NAN, comment=None), row(code=None)]
    process(
        spark,
        write(tmp_path / "raw.parquet", [*unchanged, row(code="K2")]),
        layout,
        SMALL_SAMPLE,
    )
    assert audit(spark, layout, findings_path).consistent

    store_labelled(
        frame(
            spark, [*unchanged, row(code="K2", name="Новое имя")], LABELLED_ARROW_SCHEMA
        ),
        layout,
    )
    mtimes = get_data_file_mtimes(tmp_path / "out")
    result = audit(spark, layout, findings_path)
    assert not result.consistent and get_data_file_mtimes(tmp_path / "out") == mtimes
    assert rows(result.summary) == [
        ("catalogue", 3, 1, 1, False),
        ("objects", 1, 0, 0, True),
        ("sample", 3, 1, None, False),
        ("sections", 1, 0, 0, True),
    ]
    assert "Новое имя" in result.findings.filter("problem = 'missing'").first().entry
    with pytest.raises(ValueError, match="among the audited"):
        audit(spark, layout, layout.path("catalogue"))


def test_migration_deduplicates_and_maps_to_current_codes_and_names(spark, tmp_path):
    editions = [("Свод, 2019", 1.0), ("Свод, 2021", 2.0), ("Свод, 2022", HIDDEN_VALUE)]
    edition_rows = [
        row(code="old", place="Северный край", year=2005, source=source, value=x)
        for source, x in editions
    ]
    other_rows = [
        row(code="old", place="Прежний округ", oktmo="00000000", year=2005),
        row(code=None),
    ]
    current_rows = [
        *[row()] * 9,
        row(place="Опечатка"),
        *(row(place=name, oktmo="00000000") for name in "АБ"),
    ]
    legacy_release = Release(
        "old",
        frame(spark, [*edition_rows, *other_rows]).drop("version_date"),
        own_codes=True,
    )
    result = migrate_release(
        legacy_release,
        [Release("new", frame(spark, current_rows))],
        str(tmp_path),
        "2020-01-01",
    )
    assert result.release.columns == ["row_id", *LABELLED_COLUMNS]
    assert rows(
        result.release, "row_id", "indicator_code", "object_name", "version_date"
    ) == [
        (2, "K1", "Северная область", "2020-01-01"),
        (4, "K1", "Прежний округ", "2020-01-01"),
    ]
    assert rows(result.set_aside, "row_id", "outcome") == [
        (1, "superseded"),
        (3, "superseded"),
        (5, "incomplete"),
    ]
    assert rows(result.mapping, "legacy_code", "stable_code") == [("old", "K1")]
    assert result.validation.passed and (tmp_path / "report.md").exists()


def test_sender_and_validation_reports_list_invalid_statuses(spark, tmp_path):
    observations = [
        row(source="А", year=year, status=status)
        for year, status in enumerate(["OK ", "OK ", None])
    ]
    submitted_df = frame(
        spark,
        [*observations, row(source=None), row(source=None)],
        LABELLED_ARROW_SCHEMA,
    )
    assert rows(write_sender_report(submitted_df, f"{tmp_path}/senders.md")) == [
        (None, "duplicate_key", "K1", "warn", 2, 4, False),
        (None, "null_column", "source", "warn", 2, 4, False),
        ("А", "null_column", "value_status", "warn", 1, 3, True),
        ("А", "unknown_status", None, "fail", 1, 3, True),
        ("А", "unknown_status", "OK ", "fail", 2, 1, True),
    ]
    sender_report = (tmp_path / "senders.md").read_text()
    assert sender_report.index('## "А": rejected') < sender_report.index(
        '| fail | unknown_status | "OK " | 2 | 1 |'
    )
    validate(submitted_df, "sent", f"{tmp_path}/report.md")
    assert (
        'none of ok, no_data, hidden: "OK " (2), null (1) |'
        in (tmp_path / "report.md").read_text()
    )


def test_process_raises_if_input_is_missing_or_would_be_overwritten(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        process(spark, f"{tmp_path}/absent.parquet", layout)
    with pytest.raises(ValueError, match="overwrite"):
        process(spark, "file://" + write(Path(layout.path(FULL)), [row()]), layout)
    assert layout.read(spark, FULL).count() == 1


def test_failed_validation_writes_report_with_table_path(spark, tmp_path):
    table_path = write(
        tmp_path / "sent.parquet",
        [row(value=HIDDEN_VALUE), row(section="А|\nБ", year=None)],
        LABELLED_ARROW_SCHEMA,
    )
    assert not validate_path(spark, table_path, f"{tmp_path}/docs/report.md").passed
    report = (tmp_path / "docs/report.md").read_text()
    assert re.search(rf"`{table_path}` at \d{{4}}-\d\d-\d\d \d\d:\d\d UTC", report)
    assert "| Rows: ok | 2 (100.0%) |" in report
    assert (
        "| ❌ fail | Sentinel leakage | 1 rows labelled ok hold a sentinel |" in report
    )
    assert "| 1 | А\\| Б | 1 | 1 | n/a | 100.0% |" in report
    assert "sample mode" not in report


def test_validation_never_falls_back_to_another_table(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    report_path = tmp_path / "report.md"
    with pytest.raises(FileNotFoundError):
        validate_stored(
            spark, layout, str(report_path), ReleaseExpectations(sample_mode=True)
        )
    for name in ("sample_500", "sample_1000"):
        write(Path(layout.path(name)), [row()], LABELLED_ARROW_SCHEMA)
    with pytest.raises(FileNotFoundError):
        validate_stored(spark, layout, str(report_path))
    assert validate_stored(
        spark, layout, str(report_path), ReleaseExpectations(sample_mode=True)
    ).passed
    assert "(sample mode)" in report_path.read_text()
    assert "sample_1000.parquet" in report_path.read_text()


def test_schema_mismatch_fails_validation_without_raising(spark, tmp_path):
    df = columns(
        spark,
        year=["прошлый", "2020"],
        indicator_value=["1,5", "2"],
        value_status=[1, 2],
    )
    assert not validate(df, "odd", f"{tmp_path}/report.md").passed


def test_rejected_or_interrupted_publish_preserves_current_release(
    spark, tmp_path, monkeypatch
):
    root = f"{tmp_path}/published"

    def write_and_publish(name, observations, schema=RAW_ARROW_SCHEMA):
        raw_path = write(tmp_path / f"{name}.parquet", observations, schema)
        return publish.publish_release(spark, raw_path, name, root, SMALL_SAMPLE)

    assert write_and_publish("first", [row()]).passed
    first_release = publish.published(spark, root)
    mtimes = get_data_file_mtimes(first_release.layout.processed_dir)
    assert not write_and_publish(
        "valueless",
        [row(), row()],
        RAW_ARROW_SCHEMA.remove(RAW_ARROW_SCHEMA.get_field_index("indicator_value")),
    ).passed
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(VersionedFolder, "commit", stop)
        write_and_publish("second", [row(year=2021)])
    assert publish.published(spark, root) == first_release
    assert get_data_file_mtimes(first_release.layout.processed_dir) == mtimes

    write_and_publish("second", [row(year=2021)])
    assert rows(
        publish.published(spark, root).layout.read(spark, "sample_3"), "year"
    ) == [(2021,)]
    change_log_df = publish.read_change_log(spark, root)
    assert [
        entry[1:]
        for entry in rows(
            change_log_df,
            "offered_at",
            "release",
            "passed",
            "rows_grew",
            "years_extended",
        )
    ] == [
        ("first", True, None, None),
        ("valueless", False, True, False),
        ("second", True, False, True),
    ]
    assert all(Path(path).exists() for (path,) in rows(change_log_df, "report_path"))


def test_interruption_after_commit_logs_release_exactly_once(
    spark, tmp_path, monkeypatch
):
    root = f"{tmp_path}/published"
    original_commit = VersionedFolder.commit
    raw_path = write(tmp_path / "raw.parquet", [row()])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            VersionedFolder,
            "commit",
            lambda *args, **kwargs: stop(original_commit(*args, **kwargs)),
        )
        publish.publish_release(spark, raw_path, "first", root, SMALL_SAMPLE)
    assert rows(
        publish.read_change_log(spark, root), "release", "passed", "rows_grew"
    ) == [("first", True, None)]
    assert (
        publish.publish_release(spark, raw_path, "first", root, SMALL_SAMPLE).rows_grew
        is None
    )
    assert publish.read_change_log(spark, root).count() == 1


def test_analyses_return_only_sections_when_standard_indicators_are_missing(
    spark, tmp_path
):
    layout = Layout.under(str(tmp_path))
    write(Path(layout.path("sample_1")), [row()], LABELLED_ARROW_SCHEMA)
    assert rows(run_standard_analyses(spark, layout)) == [
        ("sections", "Население", None, None, 1.0, None)
    ]
    with pytest.raises(FileNotFoundError):
        search_catalogue(spark, layout, "число")


def test_load_parses_valid_records_and_quarantines_invalid_as_raw_text(spark, tmp_path):
    valid_line = ";".join(str(row()[name]) for name in OBSERVATION_COLUMNS)
    # All records except the first are deliberately malformed.
    lines = [
        valid_line,
        ";".join(OBSERVATION_COLUMNS),
        "",
        valid_line[:20],
        valid_line.replace("2020", "20"),
        valid_line.replace("1.0", "1,0"),
    ]
    records_df = columns(
        spark, record_id=range(6), file_name=["a.csv"] * 6, record_text=lines
    )
    result = load_records(records_df, f"{tmp_path}/in", f"{tmp_path}/out")
    outcomes = enumerate(
        ["header", "blank", "bad_shape", "bad_year", "bad_value"], start=1
    )
    assert rows(result.accepted) == [(0, *row().values())]
    assert rows(result.quarantined) == [
        (record_id, "a.csv", lines[record_id], outcome)
        for record_id, outcome in outcomes
    ]


def test_quarantine_preserves_columns_and_rerun_overwrites_both_tables(spark, tmp_path):
    submitted_df = frame(
        spark, [row(), row(status="OK")], LABELLED_ARROW_SCHEMA
    ).withColumn("batch_tag", lit("x"))
    result = quarantine_rows(submitted_df, f"{tmp_path}/in", f"{tmp_path}/out")
    assert (result.accepted.columns, result.quarantined.columns) == (
        submitted_df.columns,
        [*submitted_df.columns, "reason"],
    )
    rerun_result = quarantine_rows(
        submitted_df.filter("row_id = 1"), f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert (rerun_result.accepted.count(), rerun_result.quarantined.count()) == (1, 0)


def test_rearchiving_overwrites_only_that_release(spark, tmp_path):
    archive_path = str(tmp_path)
    maintain.archive_release(
        frame(spark, [row()]).drop("version_date"), "2023", archive_path
    )
    maintain.archive_release(frame(spark, [row(), row()]), "2024", archive_path)
    maintain.archive_release(
        frame(spark, [row(version_date="new")]), "2024", archive_path
    )
    assert rows(
        maintain.read_archive(spark, archive_path), "release", "version_date"
    ) == [("2023", None), ("2024", "new")]
    with pytest.raises(ValueError, match="release name"):
        maintain.archive_release(frame(spark, [row()]), "../elsewhere", archive_path)


def test_interrupted_merge_leaves_table_readable_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path)
    updates_df = frame(spark, [row(value=HIDDEN_VALUE), row(year=2021, value=2.0)])
    maintain.merge_release(frame(spark, [row()]), table_path)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(VersionedFolder, "commit", stop)
        maintain.merge_release(updates_df, table_path)
    assert rows(maintain.read_merged(spark, table_path), "year", "indicator_value") == [
        (2020, 1.0)
    ]
    for _ in range(2):
        maintain.merge_release(updates_df, table_path)
        assert rows(
            maintain.read_merged(spark, table_path), "year", "indicator_value"
        ) == [(2020, 1.0), (2021, 2.0)]


def test_refresh_overwrites_only_recent_year_partitions_present_in_release(
    spark, tmp_path
):
    table_path = str(tmp_path)
    maintain.write_by_year(
        frame(spark, [row(year=year) for year in (None, 2021, 2022, 2022, 2023)]),
        "old",
        table_path,
    )
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(table_path).items()
        if path.parent.name != "year=2022"
    }
    for _ in range(2):
        maintain.refresh_years(
            frame(spark, [row(year=year) for year in (None, 2021, 2022, 2024)]),
            "new",
            table_path,
            2022,
        )
    assert untouched_mtimes.items() < get_data_file_mtimes(table_path).items()
    stored_rows = rows(maintain.read_by_year(spark, table_path), "year", "release")
    assert stored_rows == [
        (None, "old"),
        (2021, "old"),
        (2022, "new"),
        (2023, "old"),
        (2024, "new"),
    ]
