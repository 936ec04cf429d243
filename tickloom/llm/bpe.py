"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A merge cannot span two bytes that are never adjacent in a vocabulary token, so text can be split
between them without changing its encoding. Combined with the pre-tokenizer's word boundaries, these
splits produce short fragments. Each batch's fragments are deduplicated and encoded with vectorized
operations, and the results are concatenated. No shuffle is required.
"""

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, normalizers

from tickloom.llm.batches import batch_udf, to_list_array, sizes_to_offsets
from tickloom.llm.expressions import text_or_empty
from tickloom.llm.rows import restore_columns, stash_columns

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes stored as their own code point in a tokenizer file; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_ROUND_TRIP_FIELDS = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded_text": "string",
}


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE lookup tables, serialized with each task. Their size depends only on the tokenizer file."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merge_pairs: pa.Array
    merge_results: np.ndarray
    special_ids: dict[str, int]
    joinable: np.ndarray
    character_classes: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_pylist()
        data = np.frombuffer("".join(strings).encode(), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary[character_starts[self._word_starts(strings)]] = True

        offsets = np.flatnonzero(is_boundary)
        fragments = _to_binary_array(data, offsets)
        special_tokens = pa.array(list(self.special_ids), pa.binary())
        dict_array = pa.concat_arrays([special_tokens, fragments]).dictionary_encode()
        special_ids = pa.array(
            [[id_] for id_ in self.special_ids.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [special_ids, self._merge(dict_array.dictionary[len(special_tokens) :])]
        )
        encoded_fragments = encodings.take(dict_array.indices[len(special_tokens) :])
        first_fragment_indices = np.searchsorted(
            offsets, sizes_to_offsets(pc.binary_length(texts).to_numpy())
        )
        return pa.ListArray.from_arrays(
            encoded_fragments.offsets.take(first_fragment_indices),
            encoded_fragments.values,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        token_bytes = self.tokens.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(
                token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _word_starts(self, texts: list[str]) -> np.ndarray:
        """Return a mask of the characters in the concatenated texts that start a byte-level pre-token.

        A pre-token is a special token, a contraction, or a run of characters of the same class. The last
        whitespace character before a pre-token is split off, and is prepended to it if it is a space.
        """
        special_regex = re.compile(
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        text_starts = sizes_to_offsets([len(text) for text in texts])
        special_spans = [
            np.add(offset, match.span())
            for offset, text in zip(text_starts, texts)
            for match in special_regex.finditer(text)
        ]
        code_points = np.frombuffer(
            "".join([*texts, "\0\0\0"]).encode("utf-32-le"), np.uint32
        )
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[
            [*text_starts, *(boundary for span in special_spans for boundary in span)]
        ] = True

        classes = self.character_classes.take(code_points)
        is_space = classes == _WHITE_SPACE
        is_start = is_boundary.copy()
        is_start[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for shift, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + shift] == ord(letter))
                    & ~is_boundary[matches + shift]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return is_start[: text_starts[-1]]

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Encode all fragments at once. Each iteration merges all occurrences of each fragment's lowest-rank pair."""
        sizes = pc.binary_length(fragments).to_numpy()
        data = pc.binary_join(to_list_array(fragments, [len(fragments)]), b"")[
            0
        ].as_buffer()
        symbols = self.byte_ids[np.frombuffer(data, np.uint8)]
        fragment_ids = np.repeat(np.arange(len(sizes)), sizes)
        no_merge_rank = len(self.merge_results)
        output_symbols = [symbols[:0]]
        output_fragment_ids = [fragment_ids[:0]]
        while len(symbols):
            fragment_starts = np.flatnonzero(np.diff(fragment_ids, prepend=-1))
            pairs = symbols << 32 | np.roll(symbols, -1)
            pairs[fragment_starts - 1] = -1
            ranks = (
                pc.index_in(pairs, self.merge_pairs).fill_null(no_merge_rank).to_numpy()
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, fragment_starts),
                np.diff(fragment_starts, append=len(ranks)),
            )
            active = min_ranks < no_merge_rank
            output_symbols.append(symbols[~active])
            output_fragment_ids.append(fragment_ids[~active])

            merge_indices = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0)
            )
            merge_indices = merge_indices[(merge_indices - run_starts) % 2 == 0]
            symbols[merge_indices] = self.merge_results[ranks[merge_indices]]
            active[merge_indices + 1] = False
            symbols = symbols[active]
            fragment_ids = fragment_ids[active]
        fragment_ids = np.concatenate(output_fragment_ids)
        ids = np.concatenate(output_symbols)[np.argsort(fragment_ids, kind="stable")]
        return to_list_array(
            ids.astype(np.int32), np.bincount(fragment_ids, minlength=len(sizes))
        )


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it defines a plain byte-level BPE tokenizer."""
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    token_to_id = spec["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

    unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
    id_to_bytes = {
        id_: token.translate(byte_decoder).encode("latin-1")
        for token, id_ in token_to_id.items()
        if token not in special_ids
    }
    id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}
    byte_to_id = {
        token_bytes[0]: id_
        for id_, token_bytes in id_to_bytes.items()
        if len(token_bytes) == 1
    }
    joinable = np.zeros(2**16, bool)
    joinable[
        [
            a << 8 | b
            for token_bytes in id_to_bytes.values()
            for a, b in zip(token_bytes, token_bytes[1:])
        ]
    ] = True
    return Vocabulary(
        tokens=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
        byte_ids=np.array([byte_to_id[byte] for byte in range(256)]),
        merge_pairs=pa.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            pa.int64(),
        ),
        merge_results=np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        ),
        special_ids=special_ids,
        joinable=joinable,
        character_classes=_character_classes(),
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text``. Null or empty text yields an empty array.

    Special tokens are not inserted, but any that appear literally in the text map to their IDs. Invalid
    UTF-8 bytes are treated as U+FFFD.
    """
    encode_udf = batch_udf(vocabulary.encode, "array<int>")
    return documents.withColumn(
        "token_ids", encode_udf(make_valid_utf8(text_or_empty()))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded_text`` column by decoding ``token_ids``, including special tokens.

    A null array yields an empty string, null and unknown IDs are skipped, and truncated UTF-8 sequences
    become U+FFFD.
    """
    return df.withColumn(
        "decoded_text", batch_udf(vocabulary.decode, "string")(col("token_ids"))
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single Python worker, also adding a ``packed_ids`` column.

    ``packed_ids`` holds the IDs as little-endian unsigned 32-bit integers, the format training jobs memory-map.
    """

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        id_lists = vocabulary.encode(texts)
        ids = id_lists.values.to_numpy().astype("<u4")
        packed = _to_binary_array(ids, ids.itemsize * id_lists.offsets.to_numpy())
        return pa.StructArray.from_arrays(
            [id_lists, packed, vocabulary.decode(id_lists)], list(_ROUND_TRIP_FIELDS)
        )

    round_trip = batch_udf(
        round_trip_batch, ", ".join(map(" ".join, _ROUND_TRIP_FIELDS.items()))
    )(make_valid_utf8(text_or_empty()))
    return restore_columns(
        stash_columns(documents, trip=round_trip),
        documents,
        **{name: col("trip")[name] for name in _ROUND_TRIP_FIELDS}
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using the same Unicode version as ``tokenizers``."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_WHITE_SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(class_chars.encode("utf-32-le"), np.uint32)] = char_class
    return classes
