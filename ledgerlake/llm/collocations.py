"""Extract collocations: phrases whose parts are strongly associated at every split point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.phrase_counts import PhraseCountConfig, count_phrases
from ledgerlake.operators.merge import skew_safe_join
from ledgerlake.operators.ordered import Ordered
from ledgerlake.runtime import materialize_sized

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    nested_percent: int = 50,
    n_best: int = 2_000,
    count_config: PhraseCountConfig = PhraseCountConfig(),
) -> DataFrame:
    """Return the top `n_best` phrases (bigrams and trigrams) per `lang`, with a 1-based `rank`.

    See `count_phrases` for the counting rules and `score_phrases` for the other columns. Ties are
    broken by `a` descending, then by phrase in byte order. Texts are never truncated. Only `lang`
    and `text` are read, and the result is empty if no phrase is frequent enough.
    """
    counts = materialize_sized(count_phrases(docs, min_count, count_config))
    scored = materialize_sized(score_phrases(counts, nested_percent))
    with_sort_keys = scored.selectExpr(
        "*", "-score as lower_score", "-a as lower_count"
    )
    ordered = Ordered.of(
        with_sort_keys, ["lang"], ["lower_score", "lower_count", "phrase"]
    )
    top_n = ordered.with_total_before(n_better=F.lit(1)).rows.filter(
        F.col("n_better") < n_best
    )
    totals = counts.filter("n_words = 0").selectExpr("lang", "count as n")
    columns = "lang", "n_better + 1 as rank", "phrase", "a", "l", "r", "n", "score"
    return skew_safe_join(top_n, totals, ["lang"]).selectExpr(*columns)


def score_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """Assign each bigram and trigram the minimum `score` over its split points.

    `counts` is the materialized output of `count_phrases`. If a phrase occurs `a` times and its left
    and right parts occur `l` and `r` times, the split scores a^2 / (l * r) in millionths, rounded
    down. Ties use the first split. A bigram is dropped if a single trigram accounts for at least
    `nested_percent` percent of its occurrences.
    """

    def extract_subphrase(n_words: int) -> Column:
        """Return the first `n_words` words of the phrase, or the last ones if negative."""
        return F.substring_index("phrase", " ", n_words)

    def join_counts(
        df: DataFrame, n_words: int, subphrases: DataFrame, **aliases: str
    ) -> DataFrame:
        aliased_cols = [F.col(old).alias(new) for new, old in aliases.items()]
        lookup = subphrases.select("lang", F.col("phrase").alias("part"), *aliased_cols)
        return skew_safe_join(
            df.withColumn("part", extract_subphrase(n_words)), lookup, ["lang", "part"]
        ).drop("part")

    unigrams, bigrams, trigrams = (
        counts.filter(F.col("n_words") == n_words).selectExpr(
            "lang", "phrase", "count as a"
        )
        for n_words in (1, 2, 3)
    )
    bigrams = materialize_sized(
        join_counts(
            join_counts(bigrams, 1, unigrams, first="a"), -1, unigrams, last="a"
        )
    )
    nested_bigrams = trigrams.select(
        "lang",
        F.explode(F.array(extract_subphrase(2), extract_subphrase(-2))).alias("phrase"),
        "a",
    )
    max_nested_counts = nested_bigrams.groupBy("lang", "phrase").agg(
        F.max("a").alias("in_triple")
    )
    is_standalone = 100 * _to_decimal("in_triple") < nested_percent * _to_decimal("a")
    standalone_bigrams = bigrams.join(
        max_nested_counts, ["lang", "phrase"], "left"
    ).filter(F.isnull("in_triple") | is_standalone)

    trigrams = join_counts(trigrams, 2, bigrams, first="first", first_two="a")
    trigrams = join_counts(trigrams, -2, bigrams, last="last", last_two="a")
    min_split = F.least(
        _build_phrase_split(1, "first", "last_two"),
        _build_phrase_split(2, "first_two", "last"),
    )
    splits = standalone_bigrams.select(
        "lang", "phrase", "a", _build_phrase_split(1, "first", "last").alias("cut")
    ).union(trigrams.select("lang", "phrase", "a", min_split))
    return splits.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _build_phrase_split(split_pos: int, left_col: str, right_col: str) -> Column:
    numerator = SCORE_SCALE * _to_decimal("a") * _to_decimal("a")
    denominator = _to_decimal(left_col) * _to_decimal(right_col)
    score = F.call_function("div", numerator, denominator)
    fields = {
        "score": score,
        "k": F.lit(split_pos),
        "l": F.col(left_col),
        "r": F.col(right_col),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products stay exact up to 38 digits."""
    return F.col(count_col).cast("decimal(19, 0)")
