"""Detect quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a shared latent space and searched by cosine similarity
against an index of benchmark passages (see `cell_index`). Each candidate is verified in the task
that retrieved it, using the longest common subsequence (LCS) of the item and the words around the
passage, and whether the item's answer appears there. A benchmark that fits in one task needs a
single search pass and no shuffle. A larger one is searched block by block in the same space, and
the matches from earlier blocks are joined back to the documents.

Short items make up too little of a passage for cosine similarity to detect, so they use exact
matching. Short items common enough to match by chance are not evidence of a leak and are only logged.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import latent
from ledgerlake.llm.batches import (
    to_list_array,
    segment_sums,
    to_struct_array,
    make_text_udf,
)
from ledgerlake.llm.cell_index import CellIndex
from ledgerlake.llm.documents import (
    join_results,
    document_key,
    unused_column_name,
    with_struct_fields,
)
from ledgerlake.llm.words import Words, lcs_length
from ledgerlake.operators.ordered import Ordered
from ledgerlake.runtime import materialize_sized

log = logging.getLogger(__name__)

_CLOSING_WORDS = 5
_CALIBRATION_PASSAGES = 2_000
_PASSAGES_PER_RESIDUAL_AXIS = 32
_CANDIDATE_BATCH_SIZE = 10_000
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and search limits.

    Attributes:
        min_overlap: Fraction of an item's words a text must contain, in order, to count as a leak.
        min_overlap_with_answer: Overlap threshold used when the answer appears verbatim nearby.
        min_quoted_words: Number of consecutive item words that counts as a leak at any overlap.
        min_item_words: Shorter items are prone to chance matches, so they require a full exact
            match, with the answer nearby if they have one.
        min_rarity: How many times rarer than the corpus's rarest word a short item and its answer
            must be, assuming independent words.
        min_cosine: Minimum cosine similarity to an item's passage for a passage to be a candidate.
        rank: Number of singular vectors in the latent space, which is fitted on all items and
            documents. Large benchmarks also get residual axes.
        index_recall: Target recall for tuning the probe count, measured on noisy copies of 2,000
            benchmark passages that retain only `min_overlap_with_answer` of their words.
        min_probes: Minimum number of cells to probe, so small benchmarks are searched exhaustively.
        block_bytes: Size of each benchmark block sent to the tasks, exceeded by at most one item.
            An indexed block is about 25 times larger, and the space takes up to 1.5 KB per term.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_quoted_words: int = 13
    min_item_words: int = 8
    min_rarity: float = 10.0
    min_cosine: float = 0.25
    rank: int = 128
    index_recall: float = 0.97
    min_probes: int = 24
    block_bytes: int = 8_000_000


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array sorted by `item_id`.

    The benchmark has `item_id`, `text` and an optional `answer`, which defaults to the item's last
    words. Each leak holds the item's best `overlap` with the text, plus `has_answer` and the
    passage's `cosine` for that match (1 for short items). Null and empty texts never match, whether
    they are documents or items.
    """
    answer = F.col("answer") if "answer" in benchmark_df.columns else F.lit(None)
    items_df = benchmark_df.select(
        "item_id", "text", answer.cast("string").alias("answer")
    )
    blocks = _split_into_blocks(
        items_df.filter(F.isnotnull("text")).distinct(), search.block_bytes
    )
    *earlier_blocks, last_block = blocks or [items_df.limit(0)]
    idf = latent.compute_idf(docs_df)
    space = _space([*earlier_blocks, last_block], docs_df, idf, search.rank)
    detect_leaks = partial(_detect_block_leaks, space, idf, search)

    flagged_df = with_struct_fields(docs_df, detect_leaks(last_block))
    if earlier_blocks:
        keyed_df = docs_df.select(document_key().alias("key"), "text")
        temp_col = unused_column_name(flagged_df)
        leak_dfs = (
            keyed_df.select("key", F.explode(detect_leaks(block)["leaks"]))
            for block in earlier_blocks
        )
        leaks_df = reduce(DataFrame.union, map(materialize_sized, leak_dfs)).toDF(
            "key", "leak"
        )
        flagged_df = join_results(
            flagged_df,
            leaks_df.groupBy("key").agg(F.collect_set("leak").alias(temp_col)),
        )
        flagged_df = flagged_df.withColumn(
            "leaks", F.concat("leaks", F.coalesce(temp_col, F.array()))
        )
        flagged_df = flagged_df.drop(temp_col)
    leaks = F.sort_array("leaks")
    return flagged_df.withColumns({"leaks": leaks, "contaminated": F.size(leaks) > 0})


def _space(
    blocks: list[DataFrame], docs_df: DataFrame, idf: np.ndarray, rank: int
) -> latent.LatentSpace:
    """Fit a latent space on all benchmark items and documents, using the benchmark's vocabulary.

    Documents and items get the same total weight.
    """
    terms = np.zeros(0, np.int32)
    n_items = 0
    n_passages = 0
    for block in blocks:
        texts = block.select("text").toArrow()["text"].combine_chunks()
        passages = latent.split_passages(texts)
        terms = np.union1d(terms, passages.blocks)
        n_items = n_items + len(texts)
        n_passages = n_passages + len(passages.row)
    n_axes = min(n_passages // _PASSAGES_PER_RESIDUAL_AXIS, latent.MAX_RESIDUAL_AXES)
    weight = F.lit(1 / max(n_items, 1)).alias("weight")
    items_df = reduce(DataFrame.union, blocks).select("text", weight)
    corpus_df = docs_df.select("text", F.lit(1 / max(docs_df.count(), 1)))
    return latent.fit_latent_space(
        items_df.union(corpus_df), terms, idf, rank, residual_axes=n_axes
    )


def _detect_block_leaks(
    space: latent.LatentSpace,
    idf: np.ndarray,
    search: LeakSearchConfig,
    block: DataFrame,
) -> Column:
    """Return a struct column with the `leaks` from one benchmark block in each row's `text`."""
    table = block.toArrow()
    passages = latent.split_passages(table["text"].combine_chunks())
    id_type = block.schema["item_id"].dataType.simpleString()
    leak_type = f"struct<item_id: {id_type}, overlap: double, has_answer: boolean, cosine: double>"
    indexed_block = _BenchmarkBlock(table, passages, space, idf, search)
    if indexed_block.too_common:
        log.warning(
            "These benchmark items are too common to judge: %s",
            indexed_block.too_common,
        )
    return make_text_udf(
        indexed_block.leaks, f"leaks array<{leak_type}>", latent.SLICE_BYTES
    )("text")


def _split_into_blocks(items_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    item_bytes = F.octet_length(F.concat_ws(" ", "text", "answer")) + 1
    offsets_df = (
        Ordered.of(items_df, [], items_df.columns)
        .with_total_before(n_before=item_bytes)
        .rows
    )
    offsets_df, block_col = materialize_sized(offsets_df), F.floor(
        F.col("n_before") / block_bytes
    )
    block_ids = sorted(offsets_df.select(block_col).distinct().collect())
    return [
        offsets_df.filter(block_col == block_id).select(*items_df.columns)
        for (block_id,) in block_ids
    ]


class _BenchmarkBlock:
    """An indexed benchmark block that tasks use to detect leaks."""

    def __init__(
        self,
        table: pa.Table,
        passages: latent.Passages,
        space: latent.LatentSpace,
        idf: np.ndarray,
        search: LeakSearchConfig,
    ):
        self._ids = table["item_id"].combine_chunks()
        self._words = passages.words
        self._answers = latent.tokenize_normalized(table["answer"].combine_chunks())
        self._space = space
        self._idf = idf
        self._search = search
        is_short = np.diff(passages.words.bounds) < search.min_item_words
        surprisal = sum(
            _compute_surprisal(table[name].combine_chunks(), idf)
            for name in ("text", "answer")
        )
        is_rare = surprisal >= idf.max() + math.log(
            latent.BLOCK_WORDS * search.min_rarity
        )
        self.too_common = self._ids.filter(pa.array(is_short & ~is_rare)).to_pylist()
        self._short = _ShortItemIndex(
            table, np.flatnonzero(is_short & is_rare), search.min_item_words
        )
        is_indexed = ~is_short[passages.row]
        self._item = passages.row[is_indexed]
        self._terms = passages.terms(is_indexed)
        self._norms = passages.norms(idf)[is_indexed]
        # Projection shrinks a passage's norm. Rescale so that exact copies can reach a cosine of 1.
        embeddings = space.project(passages)[is_indexed]
        scale = self._norms / np.maximum(np.square(embeddings).sum(axis=1), 1e-12)
        calibration_set = _embed_noisy_copies(
            self._terms, space, search.min_overlap_with_answer
        )
        index = CellIndex.of(embeddings * scale[:, None])
        self._index = index.tuned(
            *calibration_set, search.index_recall, search.min_probes
        )
        log.info(
            "Passages are sought in %d of %d cells.",
            self._index.n_probes,
            index.n_probes,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        passages = latent.split_passages(texts)
        best_matches = dict.fromkeys(self._short.quoted(texts), (1.0, True, 1.0))
        for passage, item, cosine in self._candidates(passages):
            row = passages.row[passage]
            words = passages.words.hashes[passages.words.of(row)]
            if evidence := self._check(item, words, passages.first_word[passage]):
                best_matches[row, item] = max(
                    (*evidence, cosine), best_matches.get((row, item), ())
                )
        rows, items = np.array(sorted(best_matches), int).reshape(-1, 2).T
        overlap, has_answer, cosine = (
            np.array([best_matches[key] for key in sorted(best_matches)])
            .reshape(-1, 3)
            .T
        )
        leak_structs = to_struct_array(
            item_id=self._ids.take(items),
            overlap=overlap,
            has_answer=has_answer > 0,
            cosine=cosine,
        )
        return to_struct_array(
            leaks=to_list_array(
                leak_structs, np.searchsorted(rows, np.arange(len(texts) + 1))
            )
        )

    def _candidates(
        self, passages: latent.Passages
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item, cosine) for latent hits whose full vectors also meet `min_cosine`."""
        norms = passages.norms(self._idf)
        for passage_idx, query_idx in self._hits(
            self._space.project(passages) / norms[:, None]
        ):
            terms = passages.terms(passage_idx)
            n_equal = (terms[:, :, None] == self._terms[query_idx, None]).sum(
                axis=2, dtype=np.uint8
            )
            dot_products = (np.square(self._idf[terms]) * n_equal).sum(axis=1)
            cosines = np.minimum(
                dot_products / (norms[passage_idx] * self._norms[query_idx]), 1
            )
            is_similar = cosines >= self._search.min_cosine
            yield from zip(
                passage_idx[is_similar],
                self._item[query_idx[is_similar]],
                cosines[is_similar],
            )

    def _hits(self, embeddings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of similar (passage, query) pairs in batches of bounded size."""
        for passage_idx, query_idx in self._index.search(
            embeddings, self._search.min_cosine
        ):
            for start in range(0, len(passage_idx), _CANDIDATE_BATCH_SIZE):
                batch = slice(start, start + _CANDIDATE_BATCH_SIZE)
                yield passage_idx[batch], query_idx[batch]

    def _check(
        self, item: int, words: np.ndarray, position: int
    ) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if the words around `position` leak the item, else None."""
        item_words = self._words.hashes[self._words.of(item)]
        search = self._search
        answer = self._answers.hashes[self._answers.of(item)]
        margin = len(item_words) + len(answer)
        context = words[
            max(position - margin, 0) : position + 2 * latent.BLOCK_WORDS + margin
        ]
        n_common = lcs_length(item_words.tolist(), context.tolist())
        context_bytes = context.tobytes()
        has_answer = (
            answer if len(answer) else item_words[-_CLOSING_WORDS:]
        ).tobytes() in context_bytes

        overlap = n_common / len(item_words)
        ngram_size = search.min_quoted_words
        ngrams = (
            item_words[end - ngram_size : end].tobytes()
            for end in range(ngram_size, len(item_words) + 1)
        )
        meets_threshold = overlap >= (
            search.min_overlap_with_answer if has_answer else search.min_overlap
        )
        is_leak = (
            meets_threshold
            or n_common >= ngram_size
            and any(ngram in context_bytes for ngram in ngrams)
        )
        return (overlap, has_answer) if is_leak else None


class _ShortItemIndex:
    """An exact-match index of short items, keyed by a hash of up to `prefix_words` leading words."""

    def __init__(self, table: pa.Table, items: np.ndarray, prefix_words: int):
        self._words = _tokenize_multilingual(table["text"].combine_chunks())
        self._answers = _tokenize_multilingual(table["answer"].combine_chunks())
        self._by_length: dict[int, dict[int, list[int]]] = {}
        lengths = np.minimum(np.diff(self._words.bounds)[items], prefix_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngrams = self._words.grams(length)
            by_prefix = self._by_length.setdefault(length, {})
            for item in items[lengths == length].tolist():
                by_prefix.setdefault(int(ngrams[self._words.bounds[item]]), []).append(
                    item
                )

    def quoted(self, texts: pa.Array) -> set[tuple[int, int]]:
        """Return (row, item) pairs where the text contains the full item with its answer nearby."""
        if not self._by_length:
            return set()
        words = _tokenize_multilingual(texts)
        matches = set()
        for length, by_prefix in self._by_length.items():
            ngrams = words.grams(length)
            positions = np.flatnonzero(
                pc.is_in(ngrams, pa.array(list(by_prefix), pa.uint64()))
            )
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            for row, position, prefix in zip(
                rows.tolist(), positions.tolist(), ngrams[positions].tolist()
            ):
                row_words, position = (
                    words.hashes[words.of(row)],
                    position - words.bounds[row],
                )
                matches.update(
                    (row, item)
                    for item in by_prefix[prefix]
                    if self._stands(item, row_words, position)
                )
        return matches

    def _stands(self, item: int, words: np.ndarray, position: int) -> bool:
        item_words, answer = (
            tokens.hashes[tokens.of(item)] for tokens in (self._words, self._answers)
        )
        end = position + len(item_words)
        margin = len(item_words) + len(answer) + 2 * latent.BLOCK_WORDS
        contexts = (
            words[max(position - margin, 0) : position],
            words[end : end + margin],
        )
        is_exact_match = words[position:end].tobytes() == item_words.tobytes()
        return is_exact_match and any(
            answer.tobytes() in context.tobytes() for context in contexts
        )


def _embed_noisy_copies(
    terms: np.ndarray, space: latent.LatentSpace, keep_prob: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return embeddings and indices of sampled passages with words swapped in from other passages."""
    rng = np.random.default_rng(0)
    sample_idx = rng.permutation(len(terms))[:_CALIBRATION_PASSAGES]
    shuffled_terms = rng.permuted(terms[sample_idx], axis=0)
    noisy_terms = np.where(
        rng.random(shuffled_terms.shape) < keep_prob, terms[sample_idx], shuffled_terms
    )
    return space.vectors[space.row_of_term[noisy_terms]].sum(axis=1), sample_idx


def _compute_surprisal(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Return the negative log probability of each text's words occurring at a given position."""
    words = _tokenize_multilingual(texts)
    return segment_sums(
        idf[latent.words_to_term_ids(words)] + math.log(latent.BLOCK_WORDS),
        words.bounds,
    )


def _tokenize_multilingual(texts: pa.Array) -> Words:
    """Tokenize into normalized words, with one token per character in scripts without spaces."""
    spaced = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return latent.tokenize_normalized(pc.replace_substring_regex(spaced, r"\p{P}", " "))
