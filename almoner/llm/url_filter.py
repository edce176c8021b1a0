"""Filter web captures against the blocklists and allowlists in effect when each page was fetched.

Lists are change logs of ``entries`` with the columns ``list_name``, ``host``, ``path``, ``action``, ``effective_at``
and ``expires_at``. An entry matches its host and path, including all subdomains and subpaths. Only built-in
DataFrame functions are used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    unix_micros,
    when,
)

from almoner.functions.dates import timestamp_ntz_lit
from almoner.operators.dedup import first_by_key
from almoner.operators.joins import join_aggregate
from almoner.operators.ordering import OrderedGroups
from almoner.storage.scratch import ScratchFolder, materialise

# Supported entry actions, highest precedence first.
ACTIONS = ("block", "allow", "remove")

# Scheme, optional user, then the host (a name or a bracketed address), an optional port, and the path.
_URL_PATTERN = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_HOST, _PATH = 1, 2

# Host label separators (RFC 3490): the ASCII, ideographic, full-width and half-width full stops.
_LABEL_SEPARATOR_PATTERN = "[.。．｡]"

_MIN_TIMESTAMP_MICROS = -(2**63)
_CAPTURE_KEY = ["url", "moment"]


def build_validity_intervals(entries: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals of each ``action`` per ``list_name`` and ``rule``.

    Times are epoch microseconds, and a null ``valid_to`` is open-ended. An entry is valid until it expires or is
    superseded by a later entry for the same list and rule. A null ``effective_at`` means no lower bound. Ties on
    ``effective_at`` are broken by the strictest action, then the latest expiry. Entries without a host or a known
    action are ignored; those with a null list name are grouped into one list.
    """
    labels = _host_labels(col("host"))
    segments = _path_segments(col("path"))
    events = entries.where(col("action").isin(*ACTIONS) & (size(labels) > 0)).select(
        coalesce("list_name", lit("")).alias("list_name"),
        _rule_key(labels, segments).alias("rule"),
        size(labels).alias("n_labels"),
        size(segments).alias("n_segments"),
        "action",
        coalesce(
            _to_epoch_micros(entries, "effective_at"), lit(_MIN_TIMESTAMP_MICROS)
        ).alias("valid_from"),
        _to_epoch_micros(entries, "expires_at").alias("expiry"),
    )
    events = first_by_key(
        events,
        ["list_name", "rule", "valid_from"],
        [_action_precedence(), desc_nulls_first("expiry")],
    )
    history = OrderedGroups.of(events, ["list_name", "rule"], ["valid_from"], scratch)
    return (
        history.with_next("replaced_at", col("valid_from"))
        .rows.withColumn("valid_to", least("replaced_at", "expiry"))
        .where("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
        .drop("replaced_at", "expiry")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture using the rules active at its fetch time.

    The most specific rule takes precedence: longest host, then longest path, then block over allow. The verdict is
    that rule's action, or ``unlisted`` if none matches. Invalid captures have ``kept`` set to false: the verdict is
    ``malformed`` if the URL is null or has no host, and ``undated`` if the fetch time is null.

    Returns one row per capture, including duplicates: ``page_id``, ``url``, ``fetched_at``, ``verdict``,
    ``list_name``, ``rule`` and ``kept``.
    """
    classified_df = _apply_rules(
        captures, struct("page_id", "url", "fetched_at"), entries
    )
    return classified_df.select("row.*", "verdict", "list_name", "rule", "kept")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that ``classify_captures`` marks as ``kept``, preserving all input columns."""
    return _apply_rules(captures, struct("*"), entries).where("kept").select("row.*")


def _apply_rules(
    captures: DataFrame, passthrough: Column, entries: DataFrame
) -> DataFrame:
    df = captures.select(
        passthrough.alias("row"),
        "url",
        _to_epoch_micros(captures, "fetched_at").alias("moment"),
    )
    with ScratchFolder(captures.sparkSession) as scratch:
        intervals = scratch.materialise(build_validity_intervals(entries, scratch))
        matches = _as_of_join(
            _join_candidate_rules(
                df.select(*_CAPTURE_KEY).dropna().distinct(), intervals
            ),
            intervals,
            scratch,
        )
        precedence = [
            desc("n_labels"),
            desc("n_segments"),
            _action_precedence(),
            asc("list_name"),
        ]
        best_matches = first_by_key(matches, _CAPTURE_KEY, precedence)
        best_matches = materialise(
            best_matches.select(*_CAPTURE_KEY, "action", "list_name", "rule")
        )
    verdict = (
        when(
            col("url").isNull() | (size(_host_labels(_extract_url_part(_HOST))) == 0),
            "malformed",
        )
        .when(col("moment").isNull(), "undated")
        .otherwise(coalesce("action", lit("unlisted")))
    )
    classified_df = df.join(best_matches, _CAPTURE_KEY, "left").withColumn(
        "verdict", verdict
    )
    return classified_df.withColumn("kept", col("verdict").isin("allow", "unlisted"))


def _join_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join captures to matching rules regardless of time. URLs are only expanded up to the maximum rule depth."""
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()

    def explode_depths(array_col: str, min_depth: int, max_depth: int | None) -> Column:
        return explode(
            sequence(
                lit(min_depth), least(size(array_col), lit(max_depth or min_depth))
            )
        )

    host_suffix = F.slice("labels", -col("n_labels"), col("n_labels"))
    candidates = (
        captures.withColumn("labels", _host_labels(_extract_url_part(_HOST)))
        .withColumn("segments", _path_segments(_extract_url_part(_PATH)))
        .where(size("labels") > 0)
        .withColumn("n_labels", explode_depths("labels", 1, max_labels))
        .withColumn("n_segments", explode_depths("segments", 0, max_segments))
        .select(
            *_CAPTURE_KEY,
            _rule_key(host_suffix, F.slice("segments", 1, col("n_segments"))).alias(
                "rule"
            ),
        )
    )
    return join_aggregate(
        candidates, intervals.select("rule", "list_name").distinct(), ["rule"]
    )


def _as_of_join(
    lookups: DataFrame, intervals: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Join each lookup to its rule's latest interval as of the lookup time, dropping unmatched and expired rows.

    The timeline is range-partitioned, so neither a frequently fetched host nor a long rule history causes task skew.
    """
    state = struct("action", "valid_to", "n_labels", "n_segments").alias("state")
    # Lookup URLs are never empty, so an interval start sorts before lookups with the same timestamp.
    starts = intervals.select(
        "list_name",
        "rule",
        col("valid_from").alias("moment"),
        lit("").alias("url"),
        state,
    )
    timeline = starts.unionByName(lookups, allowMissingColumns=True)
    ordered = OrderedGroups.of(
        timeline, ["list_name", "rule"], ["moment", "url"], scratch
    )
    return (
        ordered.with_latest("latest", col("state"))
        .rows.where("state IS NULL AND latest IS NOT NULL")
        .select(*_CAPTURE_KEY, "list_name", "rule", "latest.*")
        .where("valid_to IS NULL OR moment < valid_to")
    )


def _extract_url_part(group: int) -> Column:
    """Extract a URL component after browser-style normalisation, so URL variants cannot bypass a rule.

    Backslashes become slashes; tabs, line breaks and surrounding spaces are removed.
    """
    cleaned_url = trim(regexp_replace("url", r"[\t\r\n]", ""))
    return regexp_extract(
        replace(cleaned_url, lit("\\"), lit("/")), _URL_PATTERN, group
    )


def _percent_decode(url_part: Column) -> Column:
    """Percent-decode a URL component, or return it unchanged if it contains an invalid escape."""
    return coalesce(try_url_decode(replace(url_part, lit("+"), lit("%2B"))), url_part)


def _host_labels(host: Column) -> Column:
    return array_remove(
        split(lower(trim(_percent_decode(host))), _LABEL_SEPARATOR_PATTERN), ""
    )


def _path_segments(path: Column) -> Column:
    """Split a path into normalised segments, resolving percent escapes, repeated slashes, ``.`` and ``..``."""
    decoded = coalesce(_percent_decode(path), lit(""))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = array_append(acc, segment)
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    return aggregate(
        split(decoded, "/"), array().cast("array<string>"), resolve_segment
    )


def _rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _action_precedence() -> Column:
    return array_position(lit(list(ACTIONS)), col("action"))


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a column to epoch microseconds, treating dates and naive timestamps as UTC in any session time zone."""
    if dict(df.dtypes)[col_name] == "timestamp":
        return unix_micros(col_name)
    since_epoch = col(col_name).cast("timestamp_ntz") - timestamp_ntz_lit(
        datetime(1970, 1, 1)
    )
    return (since_epoch.cast("decimal(20,6)") * 10**6).cast("long")
