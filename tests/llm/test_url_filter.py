"""All URLs and filter lists in these tests are synthetic."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unix_seconds, when

from statpanel.llm.url_filter import classify_captures, build_validity_intervals
from tests.comparing import largest_task_share, get_query_plan, rows
from tests.llm.corpus import assert_columns_preserved, with_colliding_columns


def hour_to_timestamp(hour):
    return (
        None
        if hour is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )


def make_filter_entries(spark, entries):
    records = [
        (pattern, action, hour_to_timestamp(start), hour_to_timestamp(end))
        for pattern, action, start, end in entries
    ]
    return spark.createDataFrame(
        records,
        "pattern string, action string, effective_at timestamp, expires_at timestamp",
    )


def make_captures(spark, captures):
    records = [
        (page_id, url, hour_to_timestamp(hour))
        for page_id, (url, hour) in enumerate(captures)
    ]
    return spark.createDataFrame(
        records, "page_id long, url string, fetched_at timestamp"
    )


def test_builds_non_overlapping_validity_intervals(spark):
    change_log = [
        ("A.example.", "block", 1, None),
        ("a.example", "block", 1, 2),
        ("https://a.example/", "allow", 1, None),
        ("a.example", "remove", 5, None),
        ("*.a.example", " Block", 100, 900),
        ("a.example", "allow", 200, 210),
        ("a.example", "block", 300, 290),
        ("a.example", "block", 400, None),
        *[
            (None, "block", 0, None),
            ("a.example", None, 3, None),
            ("a.example", "ban", 3, None),
        ],
        *[("a.example", "block", None, None), ("/path", "block", 0, None)],
    ]
    hours = [unix_seconds(name) / 3600 for name in ("valid_from", "valid_to")]
    assert rows(
        build_validity_intervals(make_filter_entries(spark, change_log * 2)).select(
            "pattern", *hours, "action"
        )
    ) == [
        ("a.example", 1, 5, "block"),
        ("a.example", 100, 200, "block"),
        ("a.example", 200, 210, "allow"),
        ("a.example", 400, None, "block"),
    ]


def test_classification_matches_point_in_time_replay_of_change_log(
    spark, no_broadcasts
):
    rng = Random(1)
    hosts = ["example", "a.example", "b.a.example", "ba.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    effective_hours = rng.sample(range(-200, 900), 150)
    change_log = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(["block", "allow", "remove", "remove"]),
            hour,
        )
        for hour in effective_hours
    ]
    change_log = [
        (*entry, rng.choice([None, entry[3] + rng.randint(1, 90)]))
        for entry in change_log
    ]
    captures = [
        (
            rng.choice(["", "w.w."]) + rng.choice(hosts),
            rng.choice(paths) + rng.choice(["", "/z/z"]),
            hour,
        )
        for hour in [*range(-250, 1000), *effective_hours * 4]
    ]

    def brute_force_classify(host, path, hour):
        latest_entries = {
            entry[:2]: entry
            for entry in sorted(change_log, key=lambda entry: entry[3])
            if entry[3] <= hour
        }
        matching_rules = [
            (len(domain), len(prefix), domain + prefix, action == "block")
            for domain, prefix, action, _, end in latest_entries.values()
            if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(f"{prefix}/")
            if action != "remove" and (end is None or hour < end)
        ]
        return max(matching_rules, default=(0, 0, None, False))[2:]

    classified_df = classify_captures(
        make_captures(
            spark, [(f"https://{host}{path}", hour) for host, path, hour in captures]
        ),
        make_filter_entries(
            spark, [(host + path, *rest) for host, path, *rest in change_log]
        ),
    )
    assert [row[1:] for row in rows(classified_df, "page_id", "rule", "blocked")] == [
        brute_force_classify(*capture) for capture in captures
    ]


def test_classifies_obfuscated_malformed_and_duplicate_captures_and_preserves_columns(
    spark,
):
    blocked_urls = [
        "HTTP://WWW.Bad.Example.:8080/",
        "https://good.example:x@bad.example",
        " bad.example?x",
        "//[::1]:80/a",
    ]
    blocked_urls += [
        "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000,
        "https://good.example//Private/1#top",
    ]
    allowed_urls = [
        "https://notbad.example",
        "https://good.example/bad.example",
        "https://good.example?u=@bad.example",
    ]
    allowed_urls += ["https://good.example/private", "", ":::", None]
    captures = make_captures(
        spark,
        [*((url, 5) for url in blocked_urls + allowed_urls), ("bad.example", None)],
    )
    captures = with_colliding_columns(captures.union(captures))
    entries = make_filter_entries(
        spark,
        [
            (pattern, "block", 0, None)
            for pattern in ("bad.example", "[::1]", "good.example/Private")
        ],
    )
    classified_df = classify_captures(
        captures.withColumn("blocked", lit("old")), entries.drop("expires_at")
    )
    expected = [
        (page_id, page_id < len(blocked_urls))
        for page_id in range(len(blocked_urls + allowed_urls) + 1)
    ]
    assert Counter(rows(classified_df, "page_id", "blocked")) == Counter(2 * expected)
    assert_columns_preserved(classified_df, captures)


def test_handles_empty_filter_list_and_empty_captures(spark):
    assert rows(
        classify_captures(
            make_captures(spark, [("a.example", 1)]), make_filter_entries(spark, [])
        ),
        "blocked",
    ) == [(False,)]
    assert classify_captures(
        make_captures(spark, []),
        make_filter_entries(spark, [("a.example", "block", 0, None)]),
    ).isEmpty()


def test_distributes_skewed_host_across_tasks_without_python_udfs(
    spark, no_broadcasts, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    url = when(col("id") % 2 == 0, "hot.example").otherwise(
        concat(F.hex("id"), lit(".example"))
    )
    captures = spark.range(20_000).select(
        "id", url.alias("url"), lit(hour_to_timestamp(5)).alias("fetched_at")
    )
    classified_df = classify_captures(
        captures,
        make_filter_entries(
            spark, [("hot.example", "block", hour, None) for hour in range(500)]
        ),
    )
    assert largest_task_share(classified_df.filter("blocked")) < 0.2
    assert "Python" not in get_query_plan(
        classified_df
    ) and "Arrow" not in get_query_plan(classified_df)
