import pytest

from statpanel.llm.__main__ import main


def test_writes_result_and_rejects_existing_output_or_missing_table(
    spark, ordinary_dir, tmp_path
):
    main(["repetition_report", ordinary_dir, f"{tmp_path}/report"], spark)
    assert spark.read.parquet(f"{tmp_path}/report").filter("NOT kept").count() > 0
    for data_dir, output in ((ordinary_dir, "report"), (str(tmp_path), "another")):
        with pytest.raises(SystemExit, match="2"):
            main(["repetition_report", data_dir, f"{tmp_path}/{output}"], spark)


def test_url_verdicts_applies_stored_blocklist_to_captures(spark, tmp_path):
    captures = [
        ("https://www.example.org/a", "2024-01-01"),
        ("https://www.example.org/a", "2024-03-01"),
    ]
    entries = [("example.org", "block", "2024-02-01")]
    spark.createDataFrame(captures, ["url", "fetched_at"]).write.parquet(
        f"{tmp_path}/captures.parquet"
    )
    spark.createDataFrame(entries, ["pattern", "action", "effective_at"]).write.parquet(
        f"{tmp_path}/url_list.parquet"
    )
    main(["url_verdicts", str(tmp_path), f"{tmp_path}/judged"], spark)
    result = spark.read.parquet(f"{tmp_path}/judged").select("fetched_at", "blocked")
    assert dict(result.collect()) == {"2024-01-01": False, "2024-03-01": True}
