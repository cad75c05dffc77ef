"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SECRET_SHAPES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def ngrams(items, n):
    return list(zip(*(items[offset:] for offset in range(n))))


def common_subsequence(one, other):
    row = [0] * (len(other) + 1)
    for word in one:
        prev_row, row = row, [0]
        for j, candidate in enumerate(other):
            row.append(
                prev_row[j] + 1 if word == candidate else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def find_secret_spans(text, full_match=False):
    """Return (kind, start, end) for base secret pattern matches, by start then pattern order."""
    spans = [
        (kind, *match.span(0 if full_match else group))
        for kind, (pattern, group, min_length) in _SECRET_SHAPES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_stats(text):
    tokens = words(text)
    five_grams = ngrams(tokens, 5)
    counts = Counter(five_grams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(five_grams)
        if counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def train_word_model(training_texts):
    """Train a smoothed word unigram model and return a function that scores a text."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    n_train = counts.total()
    total = n_train + 0.1 * (len(counts) + 1)

    def score_text(text):
        tokens = [*lower_words(text), None]
        return {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": n_train,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / total) for token in tokens
            ),
        }

    return score_text


def segmentations(data, pieces):
    """Return every segmentation of a byte string into vocabulary pieces."""

    @cache
    def segment(suffix):
        if not suffix:
            return [()]
        heads = (suffix[:length] for length in range(1, len(suffix) + 1))
        return [
            (head, *tail)
            for head in heads
            if head in pieces
            for tail in segment(suffix[len(head) :])
        ]

    return segment(data)


def context_counts(texts, order):
    """Count next-byte frequencies for each context of up to `order` bytes."""
    counts = defaultdict(Counter)
    for text in texts:
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                counts[data[pos - depth : pos]][data[pos]] += 1
    return counts


def ppm_code_length(text, counts, order):
    """Return a text's code length in bits under PPM with escape method C and exclusion."""
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            byte_counts = counts.get(data[pos - depth : pos], {})
            candidates = {
                byte: n for byte, n in byte_counts.items() if byte not in excluded
            }
            if candidates:
                frequency = candidates.get(data[pos], len(candidates))
                bits -= math.log2(
                    frequency / (sum(candidates.values()) + len(candidates))
                )
            if data[pos] in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def shingle_set(text, shingle_size):
    tokens = lower_words(text)
    return frozenset(ngrams(tokens, min(shingle_size, len(tokens))))


def connected_components(texts, shingle_size, min_percent=80):
    """Map each doc ID to the minimum ID in its component, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    parent = {doc_id: doc_id for doc_id in shingles}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    ids_by_size = sorted(
        filter(shingles.get, shingles), key=lambda doc_id: len(shingles[doc_id])
    )
    for i, left_id in enumerate(ids_by_size):
        for right_id in ids_by_size[i + 1 :]:
            if 100 * len(shingles[left_id]) < min_percent * len(shingles[right_id]):
                break
            overlap = len(shingles[left_id] & shingles[right_id])
            if 100 * overlap >= min_percent * (
                len(shingles[left_id]) + len(shingles[right_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
                parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in shingles}


def find_repeated_word_positions(texts, ngram_size):
    """Map doc IDs to the word positions covered by n-grams that also occur in a lower-ID doc."""
    first_doc_by_ngram = {}
    repeated_positions = defaultdict(set)
    for doc_id in sorted(texts):
        for start, ngram in enumerate(ngrams(lower_words(texts[doc_id]), ngram_size)):
            if first_doc_by_ngram.setdefault(hash(ngram), doc_id) != doc_id:
                repeated_positions[doc_id].update(range(start, start + ngram_size))
    return dict(repeated_positions)
