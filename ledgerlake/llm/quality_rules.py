"""Rule-based cleaning: remove non-prose lines, then reject documents that lost too much text.

All rules are row-level column expressions, so they run in the JVM without a shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.common import first_matching_label, let
from ledgerlake.llm.documents import with_struct_fields

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_CONTROL_SPACES = "\t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5

# Matches the separator between menu items or breadcrumb links.
_SEPARATOR = r"[|»›>•·](?<!\S.)(?!\S)"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
_SYMBOL_RUN = r"[!?#*$%&<>=~^@]{2,}"
# Phrases typical of consent banners, footers and placeholder text.
ENGLISH_BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "privacy policy",
    "terms of service",
    "terms of use",
    "enable javascript",
    "subscribe to our newsletter",
    "skip to content",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules.

    Attributes:
        min_words: Minimum words per document, both before and after cleaning.
        max_repeated: Maximum percentage of a document's words in repeated five-word windows.
        max_lost: Maximum percentage of a document's characters that cleaning may remove.
        max_separators: Maximum percentage of a line's words that are menu separators. A single
            separator is always allowed.
        max_mark_runs: Maximum symbol runs, such as `!!` or `###`, per 100 words of a line.
        max_notice_words: Lines with more words than this are exempt from the boilerplate rule.
        boilerplate: Phrases that identify boilerplate, matched literally and case-insensitively.
    """

    min_words: int = 10
    max_repeated: int = 20
    max_lost: int = 30
    max_separators: int = 20
    max_mark_runs: int = 30
    max_notice_words: int = 25
    boilerplate: tuple[str, ...] = ENGLISH_BOILERPLATE


def clean_documents(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add `clean_text`, the text with failing lines removed, and a `kept` flag for each document.

    Also adds the underlying metrics. For the original text: `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines`, `n_repeat_words`, and `base_failed`, which flags text that is too short or too
    repetitive. For the cleaning step: `lost_chars`, and `n_RULE_lines` for each of `LINE_RULES`,
    with each line counted under the first rule it fails.

    Blank lines are preserved. Null or empty text gets zero counts and `kept` set to false.
    """

    def build_result(
        text: Column, words: Column, lines: Column, n_repeat_words: Column
    ) -> Column:
        def array_sum(values: Column) -> Column:
            return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

        passed = F.filter(lines, lambda line: line.failed.isNull())
        failed = F.filter(lines, lambda line: line.failed.isNotNull())
        non_blank_lines = F.filter(lines, lambda line: F.size(line.words) > 0)["text"]
        n_words = F.size(words).cast("long")
        lost_chars = array_sum(F.transform(failed["text"], lambda line: F.length(line)))
        counts = {
            "n_words": n_words,
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(_replace_each(text, _SYMBOLS, "")),
            "n_dup_lines": F.size(non_blank_lines)
            - F.size(F.array_distinct(non_blank_lines)),
            "n_repeat_words": n_repeat_words,
            **{
                f"n_{rule}_lines": _count_occurrences(failed["failed"], rule)
                for rule in LINE_RULES
            },
            "lost_chars": lost_chars,
        }
        base_failed = (n_words < limits.min_words) | (
            100 * n_repeat_words > limits.max_repeated * n_words
        )
        retains_enough_text = (
            100 * lost_chars <= limits.max_lost * F.length(text).cast("long")
        ) & (
            array_sum(F.transform(passed["words"], lambda line: F.size(line)))
            >= limits.min_words
        )
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            base_failed.alias("base_failed"),
            (~base_failed & retains_enough_text).alias("kept"),
            F.array_join(passed["text"], "\n").alias("clean_text"),
        )

    def evaluate_document(lines: Column) -> Column:
        def evaluate_with_words(words: Column) -> Column:
            return let(
                _count_repeated_words(words),
                lambda n: build_result(text, words, lines, n),
            )

        return let(F.flatten(lines["words"]), evaluate_with_words)

    text = F.coalesce("text", F.lit(""))
    evaluated_lines = F.transform(
        F.split(text, "\n"), lambda line: _evaluate_line(line, limits)
    )
    return with_struct_fields(docs, let(evaluated_lines, evaluate_document))


def _evaluate_line(line: Column, limits: QualityThresholds) -> Column:
    """Return a struct of the line's `text`, its `words` and the first rule it `failed`, if any."""

    def apply_rules(words: Column) -> Column:
        n_words = F.size(words).cast("long")
        n_separators = F.regexp_count(line, F.lit(_SEPARATOR)).cast("long")
        n_symbol_runs = F.regexp_count(line, F.lit(_SYMBOL_RUN)).cast("long")
        is_short = n_words <= limits.max_notice_words
        rules = (
            100 * n_separators
            > F.greatest(limits.max_separators * n_words, F.lit(100)),
            is_short & _has_phrase(line, limits.boilerplate),
            ~line.rlike(_SENTENCE_END)
            | (100 * n_symbol_runs > limits.max_mark_runs * n_words),
        )
        failed_rule = F.when(
            n_words > 0, first_matching_label(dict(zip(LINE_RULES, rules)))
        )
        return F.struct(
            line.alias("text"), words.alias("words"), failed_rule.alias("failed")
        )

    return let(
        F.array_remove(F.split(_replace_each(line, _CONTROL_SPACES, " "), " "), ""),
        apply_rules,
    )


def _has_phrase(line: Column, phrases: tuple[str, ...]) -> Column:
    """Check whether the line contains any of the phrases, ignoring case.

    Unicode case folding is slower, so it is enabled only if a phrase is non-ASCII.
    """
    pattern = "|".join(re.escape(phrase) for phrase in phrases if phrase)
    flags = "(?i)" if pattern.isascii() else "(?iu)"
    return line.rlike(flags + pattern) if pattern else F.lit(False)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Duplicates are found by sorting. If any window hashes repeat, the hashes are sorted to find
    candidates, and those few are then sorted by their text to rule out hash collisions.
    """

    def build_window(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda x, start: F.shiftleft(x, 32).bitwiseOR(start)
        )
        candidates = _filter_duplicates_by_key(packed, lambda x: F.shiftright(x, 32))
        starts = F.transform(candidates, lambda x: x.bitwiseAND(0xFFFFFFFF).cast("int"))
        duplicates = _filter_duplicates_by_key(
            F.transform(starts, build_window), lambda x: x["words"]
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats, let(F.sort_array(duplicates["start"]), count_covered_words)
        )

    n_repeated = F.when(
        F.size(words) > _WINDOW_WORDS, let(_window_hashes(words), count_from_hashes)
    )
    return F.coalesce(n_repeated, F.lit(0)).cast("long")


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of the bigrams that cover it."""
    n_windows = F.size(words) - _WINDOW_WORDS + 1
    n_bigrams = F.size(words) - 1

    def combine(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: F.shiftleft(x, 1).bitwiseXOR(y))

    def hash_windows(bigram_hashes: Column) -> Column:
        offsets = [*range(0, _WINDOW_WORDS - 2, 2), _WINDOW_WORDS - 2]
        return reduce(
            combine,
            [F.slice(bigram_hashes, offset + 1, n_windows) for offset in offsets],
        )

    left_words = F.slice(words, 1, n_bigrams)
    right_words = F.slice(words, 2, n_bigrams)
    return let(
        F.zip_with(left_words, right_words, lambda x, y: F.xxhash64(x, y)), hash_windows
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Values must sort by that key first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return key(value).isin(prev_key, next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_sorted)


def _replace_each(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of `characters` with `replacement`.

    This operates on bytes, so it is several times faster than `translate` for a few characters.
    """
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target))
