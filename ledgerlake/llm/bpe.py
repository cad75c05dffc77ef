"""Byte-pair encoding (BPE) and decoding compatible with the `tokenizers` library.

The tokenizer file must define a lowercase, byte-level vocabulary that uses an end-of-word suffix
and drops whitespace. Words are deduplicated within each slice of texts, so merges run once per
distinct word and the result is reused for every occurrence. No shuffle is required.
"""

import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from ledgerlake.llm.batches import (
    flatten,
    to_list_array,
    slice_by_size,
    to_struct_array,
    make_text_udf,
    to_utf8_buffers,
)
from ledgerlake.llm.documents import with_struct_fields
from ledgerlake.llm.merge_tree import Merges

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin characters, which behave the same across Unicode versions and regex engines.
_LATIN = r"^[!-~\x{A1}-\x{24F}]*$"
_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 19


class Tokenizer:
    """A BPE tokenizer that loads its vocabulary, merge rules and split pattern from a file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = Merges(np.array(rules, np.int64).reshape(-1, 3))
        self._inner_ids = np.array([vocab[char] for char in _bytes_to_unicode()])
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()]
        )
        self._pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._names = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        chunks, offsets = flatten(pc.ascii_split_whitespace(texts))
        dict_array = chunks.dictionary_encode()
        distinct = dict_array.dictionary
        is_latin = pc.match_substring_regex(distinct, _LATIN)
        for special_token in self._special_ids:
            is_latin = pc.and_not(is_latin, pc.match_substring(distinct, special_token))
        latin_idx = pc.indices_nonzero(is_latin)
        other_idx = pc.indices_nonzero(pc.invert(is_latin))
        encoded = pa.concat_arrays(
            [
                self._encode_latin(distinct.take(latin_idx)),
                self._encode_any(distinct.take(other_idx)),
            ]
        )
        inverse_order = np.argsort(
            np.concatenate([latin_idx, other_idx]), kind="stable"
        )
        return _concatenate_lists(
            encoded.take(inverse_order[dict_array.indices.to_numpy()]), offsets
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list into space-separated tokens, skipping null and unknown IDs."""
        flat_ids, offsets = flatten(token_ids)
        flat_ids = flat_ids.fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._names))
        tokens = self._names.take(pa.array(flat_ids, mask=is_unknown))
        n_skipped = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        return pc.binary_join(
            to_list_array(tokens.drop_null(), offsets - n_skipped), " "
        )

    def _encode_latin(self, chunks: pa.Array) -> pa.ListArray:
        """Encode Latin chunks, normalizing and splitting them as one newline-delimited string."""
        joined = "\n".join([*chunks.to_numpy(zero_copy_only=False), ""])
        normalized = unicodedata.normalize("NFC", joined).lower()
        matches = pa.array(
            regex.findall(rf"\n|{self._pattern}", normalized), pa.string()
        )
        is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.flatnonzero(is_newline) - np.arange(len(chunks)))
        return _concatenate_lists(
            self._encode_words(matches.filter(~is_newline)), offsets
        )

    def _encode_any(self, chunks: pa.Array) -> pa.ListArray:
        """Encode arbitrary chunks, extracting special tokens first.

        The remaining text is normalized and split using the Unicode tables of `tokenizers`.
        """
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        special_re = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)

        words, special_ids, offsets = [], [], [0]
        for chunk in chunks.to_pylist():
            for part in special_re.split(chunk):
                if part in self._special_ids:
                    words.append(part)
                    special_ids.append([self._special_ids[part]])
                else:
                    for word, _ in splitter.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    ):
                        words.append(word)
                        special_ids.append(None)
            offsets.append(len(words))
        encoded = self._encode_words(pa.array(words, pa.string()))
        return _concatenate_lists(
            pc.coalesce(pa.array(special_ids, encoded.type), encoded), np.array(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        data, offsets = to_utf8_buffers(dict_array.dictionary)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        token_ids, offsets = self._merges.apply(symbols, offsets)
        return to_list_array(token_ids.astype(np.int32), offsets).take(
            dict_array.indices
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text` into a `token_ids` column. Null or blank text produces an empty array.

    No truncation or padding is applied and no special tokens are added. Special tokens already in
    the text map to their own IDs.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return to_struct_array(token_ids=tokenizer.encode(texts))

    return with_struct_fields(
        docs, make_text_udf(encode, "token_ids array<int>", _SLICE_BYTES)("text")
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens.

    A null array decodes to an empty string.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                ids.value_lengths().fill_null(0).to_numpy() + 1, _SLICE_TOKENS
            ):
                yield tokenizer.decode(ids[row_slice])

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))


def _concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment defined by `offsets`."""
    values, list_offsets = flatten(lists)
    return to_list_array(values, list_offsets[offsets])


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte.

    Printable bytes other than space map to themselves; the rest map to code points from U+0100.
    """
    fallbacks = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(fallbacks))
        for b in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
        and config["decoder"] is None
    )
    if not is_supported:
        raise ValueError(
            "Only lower-case byte-level BPE files that mark word ends are supported."
        )
