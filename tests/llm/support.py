"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

from tests.support import collect_rows

_DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi nu pe ra si to vu ze bra cli dro fen gur".split()
_STOP_WORDS = "a of the and in to".split()


def random_words(n_words, seed, syllables=_SYLLABLES):
    rng = random.Random(seed)

    def random_word():
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return [random_word() for _ in range(n_words)]


def random_prose(n_words, seed, syllables=_SYLLABLES):
    """Generate random text in lines of up to 20 words, each ending in a full stop."""
    words = random_words(n_words, seed, syllables)
    return "\n".join(
        " ".join(words[start : start + 20]) + "." for start in range(0, n_words, 20)
    )


def perturb_words(words, edit_rate, seed):
    """Apply a substitution, deletion or insertion at each word with probability `edit_rate`."""
    rng, result = random.Random(seed), []
    for word in words:
        new_word = f"edit{rng.randrange(10**9)}"
        result += (
            rng.choice([[new_word], [], [word, new_word]])
            if rng.random() < edit_rate
            else [word]
        )
    return result


def make_documents_table(rows):
    """Build an Arrow documents table from texts or row dicts; IDs default to the 0-based index."""

    def fill_defaults(row_idx, row):
        row = row if isinstance(row, dict) else {"text": row}
        n_chars = None if row["text"] is None else len(row["text"])
        return (
            dict(doc_id=row_idx, lang="xx", source=f"site{row_idx}", n_chars=n_chars)
            | row
        )

    return pa.Table.from_pylist(
        [fill_defaults(*item) for item in enumerate(rows)], _DOCUMENTS
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def by_id(df):
    return {row["doc_id"]: row for row in collect_rows(df)}


def collect_column(df, column):
    """Collect a column's values, ordered by `doc_id`."""
    return [row[column] for row in collect_rows(df.orderBy("doc_id").select(column))]
