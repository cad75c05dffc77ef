"""Detect credentials and use ownership counts to distinguish live ones from copied examples.

A tutorial key appears in the repositories of many owners, whereas a leaked key has few owners. Each
candidate is therefore hashed, and distinct repositories and owners are counted per hash across the
corpus. Only hashes and offsets leave the task that reads the text. Everything runs in the JVM.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.common import first_matching_label, let
from ledgerlake.llm.documents import join_results, document_key, unused_column_name
from ledgerlake.llm.spans import replace_spans, prefix_scan
from ledgerlake.operators.merge import fits_broadcast, skew_safe_join
from ledgerlake.runtime import materialize_sized


class CredentialKind(NamedTuple):
    """A credential detection rule. Regex group `group` captures the value and ends the match."""

    name: str
    pattern: str
    group: int
    min_length: int


# Patterns whose matches are always reported.
BASE_KINDS = (
    CredentialKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    CredentialKind("access", r"AKIA[A-Z0-9]+", 0, 20),
    CredentialKind("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Low-precision patterns, reported only when the value looks live and has few owners.
HEURISTIC_KINDS = (
    CredentialKind("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6),
    CredentialKind(
        "opaque", r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*\d)(?=[\w-]*[A-Z])[\w-]++", 0, 20
    ),
)
# Common placeholder text used instead of a real credential.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 5


def find_credentials(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return one row per candidate credential in each distinct document, with ownership counts.

    Output columns are the document `key`; `kind`; `start` and `end` in code points; `match_start`,
    the start of the full match (e.g. the variable name in an assignment); the value's
    `secret_hash`, `n_repositories` and `n_owners`; and a `verdict`.

    A value with at least `min_example_owners` owners and `min_example_repositories` repositories is
    classified as `example`. Other values are `placeholder` if they look like one, otherwise `live`.
    `repository` and `owner` are column names in `docs`. Null counts as a distinct repository or
    owner, and duplicate rows count once.
    """
    matches = F.concat(
        *[_find_matches(F.col("text"), kind) for kind in BASE_KINDS + HEURISTIC_KINDS]
    )
    docs_with_owner = docs.select(
        "doc_id",
        "text",
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
    )
    keyed = docs_with_owner.withColumn("key", document_key())
    candidates = materialize_sized(
        keyed.select("key", "repository", "owner", F.inline(matches))
    )

    by_owner = candidates.groupBy("secret_hash", "owner").agg(
        F.count_distinct(F.struct("repository")).alias("n")
    )
    ownership = by_owner.groupBy("secret_hash").agg(
        F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = first_matching_label(
        {"example": is_example, "placeholder": ~F.col("looks_live")}, "live"
    )
    joined = skew_safe_join(
        candidates.drop("repository", "owner").distinct(), ownership, ["secret_hash"]
    )
    return joined.withColumn("verdict", verdict).drop("looks_live")


def with_secrets(
    docs: DataFrame, credentials: DataFrame, output_col: str = "secrets"
) -> DataFrame:
    """Add an array of spans with `start`, `end`, `kind`, `verdict` and `match_start` fields.

    Takes the output of `find_credentials` and keeps all base-kind matches, plus heuristic matches
    that are `live` and not contained in another span. The array is sorted by start, then kind, and
    is empty when the text is null or has no secrets.
    """
    ranked = credentials.withColumn("rank", _kind_rank(F.col("kind")))
    is_base = F.col("rank") <= len(BASE_KINDS)
    window = Window.partitionBy("key").orderBy("start", "rank")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    reported = (
        ranked.filter(is_base | (F.col("verdict") == "live"))
        .withColumn("reach", F.coalesce(prev_max_end, F.lit(0)))
        .filter(is_base | (F.col("end") > F.col("reach")))
    )
    span_struct = F.struct("start", "rank", "end", "kind", "verdict", "match_start")
    spans = F.sort_array(F.collect_list(span_struct))
    per_document = reported.groupBy("key").agg(
        F.transform(spans, lambda span: span.dropFields("rank")).alias(output_col)
    )
    return join_results(docs, per_document).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def expand_to_full_matches(secrets: Column) -> Column:
    """Extend each span from `with_secrets` back to its `match_start` and re-sort the array."""

    def expand_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("end", "kind", "verdict")]
        return F.struct(
            span.match_start.alias("start"),
            _kind_rank(span.kind).alias("rank"),
            *fields
        )

    spans = F.sort_array(F.transform(secrets, expand_span))
    return F.transform(spans, lambda span: span.dropFields("rank"))


def redact_secrets(
    docs: DataFrame, credentials: DataFrame, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the `with_secrets` spans in `text` with `marker`, preserving all rows and columns.

    Only documents that may contain a credential go through the join; the rest are not shuffled.
    """
    temp_col = unused_column_name(docs)
    candidate_docs, clean_docs = _split_candidates_and_clean(docs, credentials)
    masked_text = replace_spans(F.col("text"), F.col(temp_col), marker)
    redacted = with_secrets(candidate_docs, credentials, temp_col).withColumn(
        "text", masked_text
    )
    return clean_docs.union(redacted.drop(temp_col))


def _kind_rank(kind: Column) -> Column:
    return F.array_position(
        F.lit([rule.name for rule in BASE_KINDS + HEURISTIC_KINDS]), kind
    )


def _split_candidates_and_clean(
    docs: DataFrame, credentials: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` without a shuffle: broadcast the credential keys if they fit, else use regex."""
    if fits_broadcast(credentials.count()):
        hash_col = unused_column_name(docs)
        hashes = F.broadcast(credentials.select(F.xxhash64("key").alias(hash_col)))
        join_cond = F.xxhash64(document_key()) == F.col(hash_col)
        return docs.join(hashes, join_cond, "left_semi"), docs.join(
            hashes, join_cond, "left_anti"
        )
    predicates = [
        F.col("text").rlike(kind.pattern) for kind in BASE_KINDS + HEURISTIC_KINDS
    ]
    has_match = reduce(operator.or_, predicates)
    return docs.filter(has_match), docs.filter(~has_match.eqNullSafe(True))


def _find_matches(text: Column, kind: CredentialKind) -> Column:
    """Find leftmost non-overlapping matches, dropping values shorter than `kind.min_length`.

    Spark does not return match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them.
    """

    def build_candidate(capture: Column, end: Column) -> Column:
        value = capture.value
        n_distinct = F.size(F.array_distinct(F.split(value, "")))
        looks_live = (n_distinct >= _MIN_DISTINCT_CHARACTERS) & ~value.rlike(
            _PLACEHOLDER
        )
        return F.struct(
            F.lit(kind.name).alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            (end - F.length(capture.match)).alias("match_start"),
            F.sha2(value, 256).alias("secret_hash"),
            looks_live.alias("looks_live"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(values))
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        captures = F.arrays_zip(values, matches).cast(
            "array<struct<value: string, match: string>>"
        )
        candidates = F.zip_with(
            captures, prefix_scan(lengths, operator.add), build_candidate
        )
        valid_spans = F.filter(
            candidates, lambda span: span.end - span.start >= kind.min_length
        )
        return F.when(F.size(values) > 0, valid_spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), kind.group), locate_matches
    )
