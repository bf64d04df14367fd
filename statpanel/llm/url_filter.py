"""Classify web captures against the blocklist and allowlist rules in effect at fetch time.

A list is a change log with the columns ``pattern``, ``action``, ``effective_at`` and, optionally, ``expires_at``.
A pattern is a domain, which also matches its subdomains, with an optional path, which also matches its subpaths:
``example.org/forum``. A ``block`` or ``allow`` entry is valid until it expires or the next entry for its pattern takes
effect; ``remove`` only ends the previous entry. The implementation uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unix_seconds,
)

from statpanel.llm.frames import join_on_computed_keys
from statpanel.plans.joins import lookup
from statpanel.plans.staging import materialise_as_parquet

# Actions in ascending precedence, used to break ties between entries with the same pattern and timestamp.
_ACTIONS = ["remove", "allow", "block"]

# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/\\?#]*@)?(\[[^\]]*+\]|[^/\\?#:\s]*+)(?::\d*+)?([^?#\s]*+)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the normalised ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null if open-ended).

    A pattern's intervals never overlap. Duplicates and entries without a host, date or known action are dropped.
    For entries with the same timestamp, ``block`` takes precedence over ``allow``, with ties broken by latest expiry.
    """
    pattern = concat_ws(
        "/", _extract_host(col("pattern")), _extract_path_segments(col("pattern"))
    )
    expiry = (
        col("expires_at") if "expires_at" in entries.columns else lit(None)
    ).try_cast("timestamp")
    rank = array_position(lit(_ACTIONS), lower(trim("action")))
    start = col("effective_at").try_cast("timestamp")
    changes = (
        entries.filter(
            (_extract_host(col("pattern")) != "") & start.isNotNull() & (rank > 0)
        )
        .groupBy(pattern.alias("pattern"), start.alias("valid_from"))
        .agg(
            F.max(
                struct(rank.alias("rank"), expiry.isNull(), expiry.alias("expires_at"))
            ).alias("entry")
        )
        .withColumn("day", _epoch_day("valid_from"))
    )

    # Find the next change within the day, then across days, so no window partition holds a pattern's full history.
    next_day_change = lead("first").over(Window.partitionBy("pattern").orderBy("day"))
    days = (
        changes.groupBy("pattern", "day")
        .agg(F.min("valid_from").alias("first"))
        .withColumn("next_day", next_day_change)
    )
    same_day_change = lead("valid_from").over(
        Window.partitionBy("pattern", "day").orderBy("valid_from")
    )
    intervals = changes.join(days, ["pattern", "day"]).select(
        "pattern",
        lit(_ACTIONS)[col("entry.rank") - 1].alias("action"),
        "valid_from",
        least(coalesce(same_day_change, "next_day"), "entry.expires_at").alias(
            "valid_to"
        ),
    )
    is_non_empty = col("valid_to").isNull() | (col("valid_to") > col("valid_from"))
    return intervals.filter((col("action") != "remove") & is_non_empty)


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Append the matching rule and a ``blocked`` flag to each capture, based on its ``url`` and ``fetched_at``.

    The most specific entry active at fetch time applies: longest domain first, then longest path. It is returned as
    ``rule``, ``rule_action``, ``rule_from`` and ``rule_to``. Matching ignores the port, query and fragment. Hosts are
    case-insensitive; paths are case-sensitive.

    Unmatched captures, including those without a host or fetch time, are not blocked and have a null rule.
    Duplicate rows get the same result, and an empty list blocks nothing.
    """
    intervals = materialise_as_parquet(build_validity_intervals(entries))
    max_labels, max_depth = intervals.agg(
        F.max(_domain_label_count("pattern")), F.max(_path_depth("pattern"))
    ).first()

    # Truncate URLs to the longest pattern, so pages with the same truncated URL and fetch time are evaluated once.
    host_labels = split(_extract_host(col("url")), r"\.")
    join_keys = {
        "domain": array_join(
            reverse(F.slice(reverse(host_labels), 1, max_labels or 0)), "."
        ),
        "path": array_join(
            F.slice(_extract_path_segments(col("url")), 1, max_depth or 0), "/"
        ),
        "moment": col("fetched_at").try_cast("timestamp"),
    }
    capture_keys = (
        captures.select(*(key.alias(name) for name, key in join_keys.items()))
        .dropna()
        .distinct()
    )
    active_rules = _join_as_of(
        materialise_as_parquet(capture_keys).withColumn(
            "pattern", explode(_covering_patterns())
        ),
        intervals,
    )

    rule_columns = {
        "rule": "pattern",
        "rule_action": "action",
        "rule_from": "valid_from",
        "rule_to": "valid_to",
    }
    most_specific = F.max(
        struct(
            _domain_label_count("pattern"),
            _path_depth("pattern"),
            *rule_columns.values(),
        )
    )
    best_matches = active_rules.groupBy(*join_keys).agg(
        *(most_specific[field].alias(name) for name, field in rule_columns.items())
    )
    joined = join_on_computed_keys(
        captures.drop("blocked"), best_matches, join_keys, "left"
    )
    return joined.withColumn("blocked", col("rule_action").eqNullSafe("block"))


def _join_as_of(capture_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each ``pattern`` and ``moment`` to its active interval without joining against the pattern's full history.

    Intervals are bucketed by their start and end days. The interval active at a given timestamp is then in the
    pattern's latest bucket on or before that day.
    """
    boundary_days = array_distinct(
        array_compact(array(_epoch_day("valid_from"), _epoch_day("valid_to")))
    )
    bucketed_intervals = intervals.withColumn("day", explode(boundary_days))
    days_by_pattern = bucketed_intervals.groupBy("pattern").agg(
        collect_set("day").alias("days")
    )
    last_day = array_max(F.filter("days", lambda day: day <= _epoch_day("moment")))
    bucketed_keys = materialise_as_parquet(
        lookup(capture_keys, days_by_pattern, ["pattern"])
        .withColumn("day", last_day)
        .drop("days")
    )
    not_ended = col("valid_to").isNull() | (col("moment") < col("valid_to"))
    return lookup(bucketed_keys, bucketed_intervals, ["pattern", "day"]).filter(
        (col("valid_from") <= col("moment")) & not_ended
    )


def _covering_patterns() -> Column:
    """Return every combination of a ``domain`` suffix and a ``path`` prefix."""
    labels = split("domain", r"\.")
    segments = array_remove(split("path", "/"), "")
    suffixes = transform(
        labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
    )
    depths = sequence(lit(0), size(segments))

    def append_path_prefixes(suffix: Column) -> Column:
        return transform(
            depths, lambda depth: concat_ws("/", suffix, F.slice(segments, 1, depth))
        )

    return flatten(transform(suffixes, append_path_prefixes))


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), r"[/\\]"), "")


def _domain_label_count(pattern_col: str) -> Column:
    return size(split(substring_index(pattern_col, "/", 1), r"\."))


def _path_depth(pattern_col: str) -> Column:
    return size(split(pattern_col, "/")) - 1


def _epoch_day(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / 86_400)
