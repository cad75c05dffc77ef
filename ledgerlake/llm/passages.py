"""Substring deduplication: find passages that are exact or near duplicates of an earlier document.

Documents are joined on word k-mers (seeds). Each document containing a seed is paired only with the
earliest one, so a passage in n documents produces n - 1 pairs. One shared seed makes a candidate
pair, unless too few surrounding words match to form a passage. The k-mers of each pair are then
chained and aligned (see `chaining`). Long texts are paired by section, so a whole book is not
shuffled to every document that quotes it. Word comparison is ASCII case-insensitive.

The earliest document with a seed may contain only a fragment of the passage. Unaligned runs of
repeated seeds are therefore looked up again by the hash of the whole run, so no exact duplicate is
missed. Spans that remain uncovered are then compared with each other in growing rounds, until each
is aligned or has been compared with every earlier span that could contain it.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    byte_lengths,
    flatten,
    segment_ids,
    segment_positions,
    segment_sums,
    sliced,
    slice_by_size,
    to_utf8_buffers,
)
from ledgerlake.llm.chaining import align_chains, find_anchors
from ledgerlake.llm.documents import KEY_TYPE, join_results, document_key, select_texts
from ledgerlake.llm.spans import replace_spans
from ledgerlake.llm.words import batch_lcs_lengths, split_words
from ledgerlake.operators.merge import skew_safe_join, matching, prefilter_by_keys
from ledgerlake.runtime import (
    materialize_sized,
    release_materialized,
    repartition_if_small,
)

_METRIC_COLUMNS = (
    "start",
    "end",
    "source_start",
    "source_end",
    "first_word",
    "n_words",
    "n_matched",
)
_PASSAGES_SCHEMA = f"key {KEY_TYPE}, source_key {KEY_TYPE}, " + ", ".join(
    f"{name} long" for name in _METRIC_COLUMNS
)
_SECTION_SCHEMA = (
    f"key {KEY_TYPE}, section int, text string, first_word long, first_point long"
)
_SIGNATURE_SCHEMA = "doc_id long, section int, first_word long, outline binary"
_SEED_SCHEMA = "seed long, doc_id long, place int"
_SEED_MATCH_SCHEMA = f"{_SEED_SCHEMA}, source_id long, source_place int"
_SECTION_PAIR_KEY = ["doc_id", "section", "source_id", "source_section"]
_RUN_SCHEMA = f"run long, key {KEY_TYPE}, start long, end long, first_word long"
_PAIRS_PER_TASK = 5_000
_BLOCK_WORDS = 64
_POSITION_BIT_EXPR = f"shiftleft(1L, place % {_BLOCK_WORDS})"
_BLOCKS_PER_BATCH = 500
_PACKED_SEED_DTYPE = np.dtype([("seed", "<i8"), ("doc_id", "<i8"), ("place", "<i4")])
_BYTES_PER_WORD = 7
_SEEDS_PER_BUCKET = 500_000
_N_SHUFFLE_PASSES = 2
_HOT_SEED_OCCURRENCES = 16
_SOURCE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and seed sampling settings for duplicate passage search.

    Attributes:
        min_words: Minimum passage length in words.
        identity: Minimum fraction of a passage's words that must align with the source.
        seed_words: K-mer length. One edit per five words still leaves four consecutive matches.
        window: Minimizer window size: one seed is chosen per window of k-mers. Values above 1 save
            work but can miss edited passages without `sure_words` consecutive matching words.
        section_words: Section length, excluding the `min_words` of overlap on each side.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 4
    window: int = 1
    section_words: int = 2_000

    def __post_init__(self) -> None:
        if self.min_words < self.sure_words:
            raise ValueError(
                "A passage must be long enough to hold a whole window of k-mers."
            )

    @property
    def sure_words(self) -> int:
        """Number of consecutive matching words that guarantees a shared seed."""
        return self.seed_words + self.window - 1

    @property
    def min_common(self) -> int:
        """Number of words out of `min_words` that still align at twice the allowed edit rate."""
        return int((2 * self.identity - 1) * self.min_words)


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a source document with a smaller id.

    Each row has the documents' `key` and `source_key`; the code point offsets `start`, `end`,
    `source_start` and `source_end`; and the passage's `first_word`, `n_words` and `n_matched`
    (aligned word count). Passages may overlap. Rows with the same id are not compared with each
    other, and rows with a null id or text are ignored.
    """
    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    n_words = (
        valid_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    match_blocks = _find_initial_match_blocks(
        valid_docs, n_words // _SEEDS_PER_BUCKET + 1, search
    )
    signatures = materialize_sized(
        valid_docs.mapInArrow(
            partial(_compute_section_signatures, search), _SIGNATURE_SCHEMA
        ).distinct()
    )
    pairs = materialize_sized(_find_candidate_pairs(match_blocks, signatures, search))
    paired_ids = pairs.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    texts = materialize_sized(select_texts(valid_docs, paired_ids, "doc_id"))
    aligned = materialize_sized(_aligned(texts, pairs, search))
    release_materialized(texts, pairs)

    dense_docs = materialize_sized(
        _find_repeat_dense_documents(valid_docs, match_blocks, aligned, search)
    )
    uncovered_blocks = match_blocks.join(
        dense_docs.filter("is_open"), "doc_id", "left_semi"
    )
    repeats = materialize_sized(_collect_repeated_positions(uncovered_blocks, search))
    texts = materialize_sized(select_texts(valid_docs, repeats, "doc_id"))
    # The earliest copy of an exact duplicate is the source of one of its seeds or repeats them all.
    source_ids = materialize_sized(
        dense_docs.select("doc_id")
        .union(uncovered_blocks.select("source_id"))
        .distinct()
    )
    sources = matching(valid_docs, source_ids, ["doc_id"]).select(
        document_key().alias("key"), "text"
    )
    exact_matches = materialize_sized(
        _match_uncovered_runs(
            _join_repeats_and_coverage(texts, repeats, aligned), sources, search
        )
    )
    release_materialized(match_blocks, dense_docs, source_ids)
    found = _add_passages_from_later_sources(
        texts, signatures, repeats, aligned.unionByName(exact_matches), search
    )
    release_materialized(texts, signatures, repeats)
    return found


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add `unique_text`, the text with the passages from `find_passages` removed.

    Source documents keep their copy, and texts without passages are unchanged. Also adds
    `passages`, an array of `start`, `end` and `source_doc_id` structs, and `shares_passage`, which
    is true for both duplicates and their sources.
    """
    span = F.struct("start", "end", F.col("source_key.id").alias("source_doc_id"))
    keyed_spans = passages.select("key", span.alias("span")).unionByName(
        passages.select(F.col("source_key").alias("key")), allowMissingColumns=True
    )
    spans = keyed_spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("passages")
    )
    return join_results(docs, spans).withColumns(
        {
            "passages": F.coalesce("passages", F.array()),
            "shares_passage": F.isnotnull("passages"),
            "unique_text": replace_spans(F.col("text"), F.col("passages"), ""),
        }
    )


def _find_initial_match_blocks(
    docs: DataFrame, n_buckets: int, search: PassageSearchConfig
) -> DataFrame:
    """Materialize the match blocks (see `_sites`) linking seeds to their earliest documents.

    Most seeds are unique, and one row per seed would cost several times as much as the texts. Seeds
    are therefore packed and shuffled to buckets, which match repeats to their first occurrence and
    drop the rest. Only overflow occurrences of hot seeds, which would skew a bucket, need a join.

    Even packed seeds are larger than the compressed texts, so the shuffle runs in multiple passes.
    Each pass's shuffle files are removed from disk before the next one starts.
    """

    def run_shuffle_pass(wave: int) -> DataFrame:
        pack_seeds = partial(_pack_seeds_by_bucket, n_buckets, wave, search)
        buckets = docs.mapInArrow(pack_seeds, "bucket long, pack binary").groupBy(
            "bucket"
        )
        return materialize_sized(
            buckets.applyInArrow(_match_seeds_in_bucket, _SEED_MATCH_SCHEMA)
        )

    pass_results = [
        run_shuffle_pass(wave) for wave in range(min(n_buckets, _N_SHUFFLE_PASSES))
    ]
    seed_matches = reduce(DataFrame.union, pass_results)
    overflow = seed_matches.filter("source_id is null").select(
        "seed", "doc_id", "place"
    )
    sources = seed_matches.filter("doc_id is null").select(
        "seed", "source_id", "source_place"
    )
    overflow_matches = skew_safe_join(overflow, sources.hint("shuffle_hash"), ["seed"])
    links = (
        seed_matches.filter("seed is null")
        .unionByName(overflow_matches)
        .filter("source_id < doc_id")
    )
    match_blocks = materialize_sized(
        _sites(_with_position_bitmaps(links.repartition("doc_id"), search), search)
    )
    release_materialized(*pass_results)
    return match_blocks


def _sites(links: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Aggregate seed matches from `_with_position_bitmaps` by document block and source block."""
    section, block = _section_and_block("source_place", search)
    return (
        links.withColumns({"source_section": section, "source_block": block})
        .groupBy(*_SECTION_PAIR_KEY, "block", "source_block")
        .agg(
            *_position_aggregates(),
            F.min("source_place").alias("source_first"),
            F.max("source_place").alias("source_last"),
        )
    )


def _with_position_bitmaps(seeds: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Replace `place` with its `section`, `block`, one-bit mask (`bits`), `first` and `last`."""
    position, (section, block) = F.col("place"), _section_and_block("place", search)
    position_columns = {
        "bits": F.expr(_POSITION_BIT_EXPR),
        "first": position,
        "last": position,
    }
    return seeds.withColumns(
        {"section": section, "block": block} | position_columns
    ).drop("place")


def _section_and_block(place: str, search: PassageSearchConfig) -> list[Column]:
    return [
        (F.col(place) / n_words).cast("int")
        for n_words in (search.section_words, _BLOCK_WORDS)
    ]


def _position_aggregates() -> list[Column]:
    agg_funcs = {"bits": F.bit_or, "first": F.min, "last": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _collect_repeated_positions(
    match_blocks: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Collect repeated seed positions as `places` for each `doc_id` with enough for a passage."""
    blocks = match_blocks.groupBy("doc_id", "block").agg(F.bit_or("bits").alias("bits"))
    repeats = blocks.groupBy("doc_id").agg(
        F.collect_list(F.struct("block", "bits")).alias("places"),
        F.sum(F.bit_count("bits")).alias("n_seeds"),
    )
    return repeats.filter(
        F.col("n_seeds") * search.sure_words >= search.min_common
    ).drop("n_seeds")


def _find_candidate_pairs(
    match_blocks: DataFrame, signatures: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return section pairs with a common subsequence of `min_common` words around a match block.

    Most match blocks are common phrases, which signatures filter out without shuffling any text.
    Equal words have equal signature bytes, so signatures never underestimate the overlap.
    """

    def slice_context(first: Column, last: Column) -> Column:
        start = F.greatest(first - search.min_words, "first_word")
        length = last + search.seed_words + search.min_words - start
        return F.substr("outline", start - F.col("first_word") + 1, length)

    def filter_by_lcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unsorted_batch in batches:
            # Sort by length because every block in a slice costs as much as the longest one.
            batch = unsorted_batch.take(
                np.argsort(byte_lengths(unsorted_batch["near"]))
            )
            for rows in slice_by_size(np.ones(len(batch), int), _BLOCKS_PER_BATCH):
                n_common = batch_lcs_lengths(
                    batch["near"][rows], batch["source_near"][rows]
                )
                yield batch[rows].select(_SECTION_PAIR_KEY).filter(
                    pa.array(n_common >= search.min_common)
                )

    source_signatures = signatures.withColumnsRenamed(
        {"doc_id": "source_id", "section": "source_section"}
    )
    context = slice_context(F.col("first"), F.col("last")).alias("near")
    source_context = slice_context(F.col("source_first"), F.col("source_last")).alias(
        "source_near"
    )
    targets = skew_safe_join(match_blocks, signatures, _SECTION_PAIR_KEY[:2]).select(
        *_SECTION_PAIR_KEY, "source_first", "source_last", context
    )
    joined = skew_safe_join(targets, source_signatures, _SECTION_PAIR_KEY[2:]).select(
        *_SECTION_PAIR_KEY, "near", source_context
    )
    return joined.mapInArrow(
        filter_by_lcs, joined.select(*_SECTION_PAIR_KEY).schema
    ).distinct()


def _aligned(
    texts: DataFrame,
    pairs: DataFrame,
    search: PassageSearchConfig,
    n_tasks: int | None = None,
) -> DataFrame:
    """Align section pairs to find passages, first repartitioning to `n_tasks` if given."""

    def get_sections(id_column: str) -> DataFrame:
        ids = pairs.select(id_column).toDF("id").distinct()
        paired_texts = prefilter_by_keys(texts.select("*", "key.id"), ids, ["id"])
        return paired_texts.mapInArrow(
            partial(_split_sections, search), _SECTION_SCHEMA
        ).select("*", "key.id")

    targets = pairs.join(
        get_sections("doc_id").withColumnRenamed("id", "doc_id"), _SECTION_PAIR_KEY[:2]
    )
    sources = get_sections("source_id")
    sources = sources.toDF(*[f"source_{name}" for name in sources.columns])
    joined = skew_safe_join(targets, sources, _SECTION_PAIR_KEY[2:])
    partitioned = joined.repartition(n_tasks, *_SECTION_PAIR_KEY) if n_tasks else joined
    return partitioned.mapInArrow(partial(_align, search), _PASSAGES_SCHEMA)


def _find_repeat_dense_documents(
    docs: DataFrame,
    match_blocks: DataFrame,
    aligned: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return each `doc_id` with a run of repeated seeds or an uncovered span (`is_open`).

    May include false positives. Uses only seed and passage positions, so no text is shuffled.
    """
    keys = docs.select(document_key().alias("key"))
    last_end = F.greatest(
        (F.array_max("places.block") + 1) * _BLOCK_WORDS,
        F.array_max(
            F.transform("covered", lambda span: span.first_word + span.n_words)
        ),
    )
    candidates = _join_repeats_and_coverage(
        keys, _collect_repeated_positions(match_blocks, search), aligned
    )
    padded = candidates.withColumn("n_words", last_end + search.min_words)
    return padded.mapInArrow(
        partial(_filter_repeat_dense, search), "doc_id long, is_open boolean"
    )


def _match_uncovered_runs(
    candidates: DataFrame, sources: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find exact matches in `sources` for runs of `min_words` words not yet fully `covered`."""
    uncovered_runs = materialize_sized(
        candidates.mapInArrow(partial(_extract_uncovered_runs, search), _RUN_SCHEMA)
    )
    source_runs = sources.mapInArrow(partial(_extract_all_runs, search), _RUN_SCHEMA)
    filtered_runs = prefilter_by_keys(
        source_runs, uncovered_runs.select("run").distinct(), ["run"]
    )
    first_occurrences = filtered_runs.groupBy("run").agg(
        F.min(F.struct("key", "start", "end")).alias("source")
    )
    matches = skew_safe_join(uncovered_runs, first_occurrences, ["run"]).filter(
        "source.key.id < key.id"
    )

    # Runs starting at consecutive words overlap, so a subset gives the same coverage.
    doc_window = Window.partitionBy("key").orderBy("first_word")
    first_word = F.col("first_word")
    is_interior = (
        F.lead(first_word).over(doc_window) - F.lag(first_word).over(doc_window)
    ).eqNullSafe(2)
    flagged = matches.withColumn(
        "is_needed", ~is_interior | (first_word % search.min_words == 0)
    )
    return flagged.filter("is_needed").select(
        "key",
        "start",
        "end",
        "first_word",
        *[
            F.col("source")[name].alias(f"source_{name}")
            for name in ("key", "start", "end")
        ],
        *[F.lit(search.min_words).alias(name) for name in ("n_words", "n_matched")],
    )


def _add_passages_from_later_sources(
    texts: DataFrame,
    signatures: DataFrame,
    repeats: DataFrame,
    found: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Add near-duplicate passages whose seeds all first occurred in short fragments.

    Such a passage is an uncovered span in both texts, whereas a fragment is too short to be one.
    Each iteration pairs a seed with its next earliest sources among the uncovered spans, then
    removes it from those sources. A span drops out once it is aligned or runs out of seeds.

    Highly repetitive texts have the same seed at many positions. Positions are pre-aggregated by
    block, so each block joins to a source as one row. These texts also produce many pairs from few
    bytes, so the partition count is based on the number of pairs.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_sources = _SOURCE_GROWTH_FACTOR
    stale_tables = ()
    while True:
        positions = _join_repeats_and_coverage(texts, repeats, found).mapInArrow(
            partial(_extract_uncovered_seeds, search), _SEED_SCHEMA
        )
        by_block = _with_position_bitmaps(positions, search).groupBy(
            "seed", "doc_id", "section", "block"
        )
        seeds = materialize_sized(by_block.agg(*_position_aggregates()))
        release_materialized(*stale_tables)
        if seeds.isEmpty():
            return found
        doc_rank = F.dense_rank().over(Window.partitionBy("seed").orderBy("doc_id"))
        earliest = seeds.withColumn("turn", doc_rank).filter(F.col("turn") <= n_sources)
        sources = earliest.groupBy("seed", "doc_id").agg(F.min("first"))
        sources = materialize_sized(sources.toDF("seed", "source_id", "source_place"))

        ids = materialize_sized(seeds.select("doc_id").distinct())
        texts = materialize_sized(
            texts.join(ids, F.expr("doc_id = key.id"), "left_semi")
        )
        links = skew_safe_join(repartition_if_small(seeds), sources, ["seed"]).filter(
            "source_id < doc_id"
        )
        match_blocks = _drop_short_matches(
            _sites(links.repartition("doc_id"), search), search
        )
        uncovered_signatures = signatures.join(ids, "doc_id", "left_semi")
        pairs = materialize_sized(
            _find_candidate_pairs(match_blocks, uncovered_signatures, search)
        )
        aligned = _aligned(
            texts, pairs, search, max(pairs.count() // _PAIRS_PER_TASK, parallelism)
        )
        found = found.unionByName(
            materialize_sized(_filter_new_passages(aligned, found))
        )

        last_sources = sources.groupBy("seed").agg(F.max("source_id").alias("last_id"))
        repeats = _collect_repeated_positions(
            skew_safe_join(seeds, last_sources, ["seed"]).filter("last_id < doc_id"),
            search,
        )
        n_sources = n_sources * _SOURCE_GROWTH_FACTOR
        stale_tables = (seeds, sources, ids, pairs)


def _drop_short_matches(
    match_blocks: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Drop match blocks of document pairs whose shared seeds span fewer than `min_words` words."""
    pair_window = Window.partitionBy("doc_id", "source_id")
    span = (
        F.max("last").over(pair_window)
        + search.seed_words
        - F.min("first").over(pair_window)
    )
    return match_blocks.withColumn("span", span).filter(
        F.col("span") >= search.min_words
    )


def _filter_new_passages(passages: DataFrame, found: DataFrame) -> DataFrame:
    """Return passages not contained in any already `found`, each with its earliest source."""
    contains_expr = "it.first_word <= first_word and first_word + n_words <= it.first_word + it.n_words"
    new_passages = passages.join(_collect_covered_ranges(found), "key", "left")
    new_passages = new_passages.filter(
        f"covered is null or not exists(covered, it -> {contains_expr})"
    )
    earliest = F.min_by(
        F.struct(*passages.columns), F.struct("source_key", "source_start")
    )
    return (
        new_passages.groupBy("key", "start", "end")
        .agg(earliest.alias("it"))
        .select("it.*")
    )


def _join_repeats_and_coverage(
    texts: DataFrame, repeats: DataFrame, found: DataFrame
) -> DataFrame:
    return texts.join(repeats, F.expr("doc_id = key.id")).join(
        _collect_covered_ranges(found), "key", "left"
    )


def _collect_covered_ranges(found: DataFrame) -> DataFrame:
    ranges = F.collect_list(F.struct("first_word", "n_words"))
    return found.groupBy("key").agg(ranges.alias("covered"))


class _TokenizedTexts:
    """Words and k-mer hashes for a batch of texts."""

    def __init__(self, texts: pa.Array, k: int):
        self.words = split_words(pc.ascii_lower(texts))
        self._k = k
        self.kmers = self.words.grams(k)
        data, self._bounds = to_utf8_buffers(texts)
        self._continuations = np.flatnonzero(data >> 6 == 0b10)

    def words_of(self, row: int) -> list[int]:
        return self.words.hashes[self.words.of(row)].tolist()

    def kmers_of(self, row: int) -> np.ndarray:
        kmers = self.kmers[self.words.of(row)]
        return kmers[: max(len(kmers) - self._k + 1, 0)]

    def locate(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and position within that row of each word selected by `mask`."""
        rows = segment_ids(self.words.bounds)[mask]
        return rows, np.flatnonzero(mask) - self.words.bounds[rows]

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Convert word ranges to code point ranges."""
        row_starts = self.words.bounds[rows]
        words = self.words
        byte_offsets = [
            self._bounds[rows],
            words.starts[row_starts + starts],
            words.ends[row_starts + ends - 1],
        ]
        char_offsets = np.array(byte_offsets) - np.searchsorted(
            self._continuations, byte_offsets
        )
        return char_offsets[1:] - char_offsets[0]

    def sections(self, search: PassageSearchConfig) -> tuple[np.ndarray, ...]:
        """Return each section's row index, index within that row, and word range."""
        n_words = np.diff(self.words.bounds)
        bounds = sizes_to_offsets(-(-n_words // search.section_words))
        rows = segment_ids(bounds)
        section_ids = segment_positions(bounds)
        starts = np.maximum(section_ids * search.section_words - search.min_words, 0)
        ends = np.minimum(
            (section_ids + 1) * search.section_words + search.min_words, n_words[rows]
        )
        return rows, section_ids.astype(np.int32), starts, ends

    def runs(self, keys: pa.Array, mask: np.ndarray) -> pa.RecordBatch:
        """Return the complete k-mers that start at the words selected by `mask`."""
        mask = mask & (self.words.remaining() >= self._k)
        rows, positions = self.locate(mask)
        start, end = self.spans(rows, positions, positions + self._k)
        run_hashes = self.kmers[mask].view(np.int64)
        return pa.record_batch(
            {
                "run": run_hashes,
                "key": keys.take(rows),
                "start": start,
                "end": end,
                "first_word": positions,
            }
        )


def _extract_seeds(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield minimizers: the k-mers with the smallest hash in at least one window."""
    for batch in sliced(batches):
        texts = _TokenizedTexts(batch["text"], search.seed_words)
        kmers = texts.kmers | np.uint64(1)
        remaining = texts.words.remaining()
        window_min = kmers.copy()
        for shift in range(1, search.window):
            np.minimum(window_min[:-shift], kmers[shift:], out=window_min[:-shift])
        window_min[remaining < search.sure_words] = 0
        is_seed = kmers == window_min
        for shift in range(1, search.window):
            is_seed[shift:] |= kmers[shift:] == window_min[:-shift]
        # Within a run of identical seeds, one per window is enough.
        equals_next = is_seed[1:] & is_seed[:-1] & (kmers[1:] == kmers[:-1])
        interior = np.flatnonzero(equals_next[1:] & equals_next[:-1]) + 1
        is_seed[interior] = remaining[interior] % search.window == 0

        rows, positions = texts.locate(is_seed)
        seeds = kmers[is_seed].view(np.int64)
        ids = batch["doc_id"].take(rows)
        yield pa.record_batch(
            {"seed": seeds, "doc_id": ids, "place": positions.astype(np.int32)}
        )


def _pack_seeds_by_bucket(
    n_buckets: int,
    wave: int,
    search: PassageSearchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each slice's seeds into one binary payload per bucket in this shuffle pass.

    To limit skew, only the earliest occurrences of a hot seed go to its bucket. The slice's
    overflow goes to a separate bucket with a negative id.
    """
    for batch in sliced(batches, 4 * SLICE_BYTES):
        table = pa.Table.from_batches(_extract_seeds(search, iter([batch])))
        buckets = (table["seed"].to_numpy() >> 1) % n_buckets
        pass_indices = np.flatnonzero(buckets % _N_SHUFFLE_PASSES == wave)
        hashes, *location_columns = (
            column.to_numpy()[pass_indices] for column in table.columns
        )
        seeds = np.rec.fromarrays([hashes, *location_columns], dtype=_PACKED_SEED_DTYPE)
        hot_indices, bounds = _group_repeated_hashes(hashes, _HOT_SEED_OCCURRENCES + 1)
        hot_indices = hot_indices[
            np.lexsort((hot_indices, seeds["doc_id"][hot_indices], segment_ids(bounds)))
        ]
        overflow_indices = hot_indices[
            segment_positions(bounds) >= _HOT_SEED_OCCURRENCES
        ]
        regular_indices = np.delete(np.arange(len(hashes)), overflow_indices)
        buckets = buckets[pass_indices[regular_indices]].astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
        indices_by_bucket = dict(
            zip(
                bucket_ids.tolist(), np.split(regular_indices[order], bucket_starts[1:])
            )
        )
        if len(overflow_indices):
            indices_by_bucket[-1 - zlib.crc32(seeds)] = overflow_indices
        # Transpose into byte planes so that ids and positions compress well.
        rows = np.frombuffer(seeds, np.uint8).reshape(-1, _PACKED_SEED_DTYPE.itemsize)
        byte_planes = (
            np.ascontiguousarray(rows.take(indices, axis=0).T)
            for indices in indices_by_bucket.values()
        )
        payloads = pa.array([planes.tobytes() for planes in byte_planes], pa.binary())
        yield pa.record_batch(
            {"bucket": pa.array(list(indices_by_bucket), pa.int64()), "pack": payloads}
        )


def _match_seeds_in_bucket(bucket: pa.Table) -> pa.Table:
    """Return seed matches (null `seed`) and the first occurrences of hot seeds (null `doc_id`).

    Overflow occurrences pass through with null source columns.
    """
    payloads = (
        np.frombuffer(payload, np.uint8) for payload in bucket["pack"].to_pylist()
    )
    rows = np.hstack(
        [payload.reshape(_PACKED_SEED_DTYPE.itemsize, -1) for payload in payloads]
    ).T
    seeds = np.ascontiguousarray(rows).view(_PACKED_SEED_DTYPE).ravel()
    if bucket["bucket"][0].as_py() < 0:
        return _build_seed_match_table(
            **{name: seeds[name].copy() for name in _PACKED_SEED_DTYPE.names}
        )

    repeated_indices, bounds = _group_repeated_hashes(seeds["seed"].copy(), 2)
    ids = seeds["doc_id"][repeated_indices]
    positions = seeds["place"][repeated_indices]
    group_ids = segment_ids(bounds)
    source_ids = np.minimum.reduceat(ids, bounds[:-1])
    is_duplicate = ids > source_ids[group_ids]
    source_positions = np.where(is_duplicate, np.iinfo(positions.dtype).max, positions)
    sources = {
        "source_id": source_ids,
        "source_place": np.minimum.reduceat(source_positions, bounds[:-1]),
    }

    def attach_sources(groups: np.ndarray, **columns: np.ndarray) -> pa.Table:
        return _build_seed_match_table(
            **columns, **{name: values[groups] for name, values in sources.items()}
        )

    # Sort matches by document so that they compress well.
    duplicate_indices = np.flatnonzero(is_duplicate)[np.argsort(ids[is_duplicate])]
    hot_groups = np.flatnonzero(np.diff(bounds) >= _HOT_SEED_OCCURRENCES)
    links = attach_sources(
        group_ids[duplicate_indices],
        doc_id=ids[duplicate_indices],
        place=positions[duplicate_indices],
    )
    return pa.concat_tables(
        [
            links,
            attach_sources(
                hot_groups, seed=seeds["seed"][repeated_indices[bounds[hot_groups]]]
            ),
        ]
    )


def _build_seed_match_table(**columns: np.ndarray) -> pa.Table:
    """Build a table with `_SEED_MATCH_SCHEMA`, filling missing columns with nulls."""
    types = {
        name: pa.from_numpy_dtype(_PACKED_SEED_DTYPE[name])
        for name in _PACKED_SEED_DTYPE.names
    }
    types |= {"source_id": types["doc_id"], "source_place": types["place"]}
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.nulls(n_rows, dtype) for name, dtype in types.items()} | columns
    )


def _group_repeated_hashes(
    values: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return grouped indices and group offsets for hashes occurring at least `min_count` times."""
    # Counting hash prefixes filters out most rare hashes and is much cheaper than sorting them.
    prefixes = (values.view(np.uint64) >> 63 - len(values).bit_length()).view(np.int64)
    candidates = np.flatnonzero((np.bincount(prefixes) >= min_count)[prefixes])
    order = candidates[np.argsort(values[candidates])]
    sorted_values = values[order]
    sizes = np.diff(
        np.flatnonzero(sorted_values[1:] != sorted_values[:-1]),
        prepend=-1,
        append=len(order) - 1,
    )
    is_frequent = sizes >= min_count
    return order[np.repeat(is_frequent, sizes)], sizes_to_offsets(sizes[is_frequent])


def _split_sections(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        texts = _TokenizedTexts(batch["text"], k=1)
        rows, section_ids, starts, ends = texts.sections(search)
        spans, full_texts = texts.spans(rows, starts, ends), batch["text"].to_pylist()
        section_texts = [
            full_texts[row][start:end] for row, start, end in zip(rows, *spans)
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "section": section_ids,
                "text": pa.array(section_texts, pa.string()),
                "first_word": starts,
                "first_point": spans[0],
            }
        )


def _compute_section_signatures(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a signature for each section, with one hash byte per word."""
    for batch in sliced(batches):
        texts = _TokenizedTexts(batch["text"], k=1)
        rows, section_ids, starts, ends = texts.sections(search)
        hash_bytes, offsets = (
            texts.words.hashes.astype(np.uint8).tobytes(),
            texts.words.bounds[rows],
        )
        signatures = [
            hash_bytes[start:end]
            for start, end in zip(offsets + starts, offsets + ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "section": section_ids,
                "first_word": starts,
                "outline": pa.array(signatures, pa.binary()),
            }
        )


def _align(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = byte_lengths(batch["text"]) + byte_lengths(batch["source_text"])
        for rows in slice_by_size(sizes, SLICE_BYTES):
            yield _align_pairs(search, batch[rows])


def _align_pairs(search: PassageSearchConfig, pairs: pa.RecordBatch) -> pa.RecordBatch:
    target, source = (
        _TokenizedTexts(pairs[name], search.seed_words)
        for name in ("text", "source_text")
    )
    alignments = []
    for row in range(len(pairs)):
        anchors = find_anchors(
            target.kmers_of(row), source.kmers_of(row), search.seed_words
        )
        words = target.words_of(row), source.words_of(row)
        matches = align_chains(*words, anchors, search.min_words, search.identity)
        alignments += [(row, *match) for match in matches]
    rows, start, end, *source_range, n_matched = (
        np.array(alignments, np.int64).reshape(-1, 6).T
    )
    metrics = (
        *target.spans(rows, start, end) + pairs["first_point"].to_numpy()[rows],
        *source.spans(rows, *source_range)
        + pairs["source_first_point"].to_numpy()[rows],
        start + pairs["first_word"].to_numpy()[rows],
        end - start,
        n_matched,
    )
    keys = pairs.select(["key", "source_key"]).take(rows)
    return pa.record_batch(
        [*keys.columns, *metrics], [*keys.schema.names, *_METRIC_COLUMNS]
    )


def _extract_all_runs(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        yield _TokenizedTexts(batch["text"], search.min_words).runs(
            batch["key"], np.True_
        )


def _filter_repeat_dense(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for full_batch in batches:
        for rows in slice_by_size(
            full_batch["n_words"].to_numpy(), SLICE_BYTES // _BYTES_PER_WORD
        ):
            batch = full_batch[rows]
            bounds = sizes_to_offsets(batch["n_words"].to_numpy())
            is_repeated, is_uncovered = _build_word_masks(bounds, batch)
            is_seeded = _find_seeded_run_starts(is_repeated, search)
            is_span_start = is_seeded & (
                _leading_sums(is_uncovered, search.min_words) > 0
            )
            is_span_start |= _find_uncovered_span_starts(
                is_repeated, is_uncovered, search
            )
            columns = {
                "doc_id": batch["doc_id"],
                "is_open": segment_sums(is_span_start, bounds) > 0,
            }
            yield pa.record_batch(columns).filter(
                pa.array(segment_sums(is_span_start | is_seeded, bounds) > 0)
            )


def _extract_uncovered_runs(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs with a repeated seed in every window and at least one word not `covered`."""
    for batch in sliced(batches):
        texts = _TokenizedTexts(batch["text"], search.min_words)
        is_repeated, is_uncovered = _build_word_masks(texts.words.bounds, batch)
        has_uncovered_word = _leading_sums(is_uncovered, search.min_words) > 0
        yield texts.runs(
            batch["key"],
            _find_seeded_run_starts(is_repeated, search) & has_uncovered_word,
        )


def _extract_uncovered_seeds(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated seeds within uncovered spans."""
    length = search.min_words
    for batch in sliced(batches):
        texts = _TokenizedTexts(batch["text"], search.seed_words)
        is_repeated, is_uncovered = _build_word_masks(texts.words.bounds, batch)
        is_span_start = _find_uncovered_span_starts(is_repeated, is_uncovered, search)
        is_span_start &= texts.words.remaining() >= length
        mask = is_repeated & (_trailing_sums(is_span_start, length) > 0)
        rows, positions = texts.locate(mask)
        seeds = texts.kmers[mask].view(np.int64)
        ids = batch["doc_id"].take(rows)
        yield pa.record_batch(
            {"seed": seeds, "doc_id": ids, "place": positions.astype(np.int32)}
        )


def _find_seeded_run_starts(
    is_repeated: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Mark the start of each run of `min_words` words with a repeated seed in every window."""
    is_empty_window = _leading_sums(is_repeated, search.window) == 0
    return _leading_sums(is_empty_window, search.min_words - search.sure_words + 1) == 0


def _find_uncovered_span_starts(
    is_repeated: np.ndarray, is_uncovered: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Mark the start of each span that is dense in repeated seeds but not fully covered.

    A span has `min_words` words. Both ends and at least `min_common` words must lie in repeated
    seeds, and no gap between seeds may exceed the edit budget for a passage of that length.
    """
    length = search.min_words
    gap_limit = round((1 - search.identity) * length) + search.window
    in_seed = _trailing_sums(is_repeated, search.seed_words) > 0
    is_gap_start = _leading_sums(in_seed, gap_limit) == 0
    return (
        in_seed
        & np.roll(in_seed, 1 - length)
        & (_leading_sums(is_gap_start, max(length - gap_limit, 1)) == 0)
        & (_leading_sums(in_seed, length) >= search.min_common)
        & (_leading_sums(in_seed & is_uncovered, length) > 0)
    )


def _build_word_masks(
    row_offsets: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the words listed in `places`, and the words outside all `covered` ranges.

    `row_offsets` holds the row boundaries in the flattened word array.
    """
    n_words = row_offsets[-1]
    blocks, bounds = flatten(batch["places"])
    starts = (
        row_offsets[segment_ids(bounds)]
        + blocks.field("block").to_numpy() * _BLOCK_WORDS
    )
    block, bit = np.nonzero(
        blocks.field("bits").to_numpy()[:, None] >> range(_BLOCK_WORDS) & 1
    )
    seed_counts = np.bincount(starts[block] + bit, minlength=n_words)[:n_words]

    passages, bounds = flatten(batch["covered"])
    starts = row_offsets[segment_ids(bounds)] + passages.field("first_word").to_numpy()
    ends = starts + passages.field("n_words").to_numpy()
    start_counts, end_counts = (
        np.bincount(positions, minlength=n_words)[:n_words]
        for positions in (starts, ends)
    )
    return seed_counts > 0, np.cumsum(start_counts - end_counts) == 0


def _trailing_sums(values: np.ndarray, length: int) -> np.ndarray:
    """Return the rolling sum of the `length` values ending at each position."""
    return _leading_sums(values[::-1], length)[::-1]


def _leading_sums(values: np.ndarray, length: int) -> np.ndarray:
    """Return the rolling sum of the `length` values starting at each position."""
    prefix_sums = np.cumsum(np.pad(values, (1, length - 1)))
    return prefix_sums[length:] - prefix_sums[:-length]
