"""Point-in-time URL filtering against the blocklist and allowlist entries active at fetch time.

A list is a changelog of timestamped entries with these columns:

- `list_name`: each list tracks a pattern's history independently.
- `pattern`: a domain with an optional path, also matching subdomains and subpaths. It is parsed
  as a URL, so the scheme, port, query and host case are ignored.
- `action`: `block`, `allow`, or `remove`, which deletes the pattern from the list.
- `effective_at`: when the entry supersedes the previous one. Null means no lower bound.
- `expires_at`: when the entry expires. Null means never.

Everything runs in the JVM. Histories are range-partitioned to handle skew, so neither a host with
a third of the captures nor a pattern with a long history has to fit into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.common import let
from ledgerlake.llm.documents import join_results
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.operators.ordered import Ordered
from ledgerlake.runtime import materialize_sized

# In ascending order of precedence, used to break ties between entries.
_ACTIONS = ("remove", "allow", "block")
_SCHEME_AND_USER = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
_URL = _SCHEME_AND_USER + r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_SINCE_EVER, _FOR_EVER = -(2**63) + 1, 2**63 - 1


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals: `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    Intervals include their start and exclude their end; null means unbounded. Intervals for the
    same list and pattern never overlap. Ties on `effective_at` are broken by action (`block`, then
    `allow`, then `remove`), then by latest expiry. Entries with no host or an unknown action are
    dropped, and a null list name is treated as an empty string.
    """
    normalized = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _pattern(_host_labels("pattern"), _path_segments("pattern")).alias("pattern"),
        F.coalesce(_to_micros("effective_at"), F.lit(_SINCE_EVER)).alias("start"),
        F.coalesce(_to_micros("expires_at"), F.lit(_FOR_EVER)).alias("expiry"),
        "action",
    ).filter(F.col("action").isin(*_ACTIONS) & F.col("pattern").rlike("^[^/]"))
    top_entry = F.max(F.struct(_precedence(F.col("action")), "expiry", "action")).alias(
        "entry"
    )
    changes = normalized.groupBy("list_name", "pattern", "start").agg(top_entry)

    newest_first = Ordered.of(
        changes.withColumn("age", -F.col("start")), ["pattern", "list_name"], ["age"]
    )
    versions = newest_first.with_previous(replaced=F.col("start")).rows
    end = F.least("replaced", "entry.expiry")
    return versions.filter(
        (F.col("entry.action") != "remove") & (F.col("start") < end)
    ).select(
        "list_name",
        "pattern",
        "entry.action",
        F.timestamp_micros(F.nullif("start", F.lit(_SINCE_EVER))).alias("valid_from"),
        F.timestamp_micros(F.nullif(end, F.lit(_FOR_EVER))).alias("valid_to"),
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the best matching interval for each row's `url` and `fetched_at`.

    Matching intervals active at fetch time are ranked by longest host, then longest path, then
    `block` over `allow`, then the alphabetically last list name. If none match (e.g. a null or
    unparseable URL, or a null timestamp), the capture is not blocked and the `validity_intervals`
    columns are null. Duplicate rows are preserved.
    """
    intervals = materialize_sized(validity_intervals(entries))
    join_key = F.struct("url", _to_micros("fetched_at").alias("time"))
    probes = _probes(captures.select(join_key.alias("key")), intervals)

    interval = F.struct(*[F.col(f"interval.{name}") for name in intervals.columns])
    rank = F.struct(
        "n_labels", "n_segments", _precedence(F.col("interval.action")), "list_name"
    )
    best_interval = F.max_by(interval, rank).alias("best")
    best_matches = (
        _join_active_intervals(probes, intervals).groupBy("key").agg(best_interval)
    )
    joined = join_results(captures, best_matches.select("key", "best.*"), join_key)
    return joined.withColumn("blocked", F.col("action").eqNullSafe("block"))


def _probes(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each capture with every listed pattern that matches its URL, regardless of time."""
    max_depths = intervals.agg(
        F.max(F.size(_host_labels("pattern"))),
        F.max(F.regexp_count("pattern", F.lit("/"))),
    )
    max_labels, max_segments = (n or 0 for n in max_depths.first())

    def explode_lengths(array_col: str, max_length: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.least(F.size(array_col), F.lit(max_length)))
        )

    parsed = captures.filter("key.url is not null and key.time is not null").select(
        "key",
        _host_labels("key.url").alias("labels"),
        _path_segments("key.url").alias("segments"),
    )
    exploded = (
        parsed.withColumn("n_labels", explode_lengths("labels", max_labels))
        .filter("n_labels > 0")
        .withColumn("n_segments", explode_lengths("segments", max_segments))
    )
    pattern = _pattern(
        F.slice("labels", -F.col("n_labels"), "n_labels"),
        F.slice("segments", 1, "n_segments"),
    )
    patterns = exploded.select(
        "key", "n_labels", "n_segments", pattern.alias("pattern")
    )
    return skew_safe_join(
        patterns, intervals.select("pattern", "list_name").distinct(), ["pattern"]
    )


def _join_active_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each probe to the `interval` active at its time, dropping unmatched probes."""
    interval_events = intervals.select(
        "pattern",
        "list_name",
        F.coalesce(_to_micros("valid_from"), F.lit(_SINCE_EVER)).alias("time"),
        F.struct("*").alias("interval"),
    )
    probe_events = probes.distinct().withColumn("time", F.col("key.time"))
    timeline = interval_events.unionByName(probe_events, allowMissingColumns=True)
    # Interval rows have a null key, so they sort before probes with the same timestamp.
    ordered = Ordered.of(timeline, ["pattern", "list_name"], ["time", "key"])
    with_latest = ordered.with_previous(latest=F.col("interval")).rows.filter(
        F.isnotnull("key")
    )
    end = F.coalesce(_to_micros("latest.valid_to"), F.lit(_FOR_EVER))
    active = with_latest.filter(F.isnotnull("latest") & (F.col("time") < end))
    return active.withColumn("interval", F.col("latest"))


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    """Return the percent-decoded path segments, with `.` and `..` resolved."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.array(segment))
        )

    def resolve(segments: Column) -> Column:
        resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    def decode(path: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
        )

    segments = F.split(let(F.regexp_extract(url_col, _URL, 2), decode), "/")
    return let(F.array_remove(F.array_remove(segments, ""), "."), resolve)


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _precedence(action: Column) -> Column:
    return F.array_position(F.lit(list(_ACTIONS)), action).alias("precedence")


def _to_micros(timestamp_col: str) -> Column:
    return F.unix_micros(F.col(timestamp_col).cast("timestamp"))
