"""Byte-level BPE encoding and decoding, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that re-encoding the pair alone yields the same two tokens. An Aho-Corasick automaton lists
the tokens ending at each byte, exactly one of which is compatible with the last token of the preceding
prefix. Storing that token for every prefix and backtracking yields the ids without performing any merges.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillwise.llm.batches import BoundedCache, list_array
from tillwise.llm.columns import sanitized_text, with_struct_fields
from tillwise.llm.execution import use_small_batches

# Byte-level pre-tokenization pattern. Merges never cross the boundaries of the resulting pieces.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode whitespace. Pieces never cross a chunk boundary, so token ids can be cached per chunk.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Fast path for the most common kind of chunk, which is a single piece in every Unicode version.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class Vocabulary:
    """The tokens and merges of a byte-level ``tokenizer.json``. Truncation and padding settings are ignored."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        ids = config["model"]["vocab"]
        byte_map = dict(
            enumerate(sorted(set(range(256)) - _VISIBLE_BYTES), start=0x100)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for text, token in (ids | self.special).items():
            self.tokens[token] = (
                text.encode()
                if text in self.special
                else text.translate(byte_map).encode("latin-1")
            )


class Encoder:
    """Encodes texts to token ids, packed as little-endian 32-bit integers. Each task builds its own instance."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._rank: dict[tuple[int, int], int] = {}
        # Maps each token that BPE can produce to (merge rank, left token, right token).
        self._origin = {
            token: (-1, token, token)
            for token, data in enumerate(vocabulary.tokens)
            if len(data) == 1
        }
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart((left, right))
            ):
                self._rank[left, right], self._origin[token] = rank, (rank, left, right)
        self._automaton = ahocorasick.Automaton()
        for token in self._origin:
            data = vocabulary.tokens[token]
            self._automaton.add_word(data.decode("latin-1"), (token, len(data)))
        self._automaton.make_automaton()

        self._special = vocabulary.special
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_special = re.compile(f"({special_pattern or '(?!)'})").split
        # Regex engines disagree on which recent code points are letters, so use the one from `tokenizers`.
        self._split_pieces = Split(Regex(PIECE_PATTERN), "isolated").pre_tokenize_str
        self._compatible, self._encoded = BoundedCache(self._stay_apart), BoundedCache(
            self._encode_chunk
        )

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check that no merge would apply across the two tokens' boundary by undoing their merges, latest first."""
        (left, right), rank_limit = pair, math.inf
        while self._rank.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        compatible = self._compatible
        last_tokens: list[tuple[int, int] | None] = [None] * len(data)
        for end, match in self._automaton.iter(data):
            if last_tokens[end] is None:
                token, length = match
                if length > end or compatible[last_tokens[end - length][0], token]:
                    last_tokens[end] = match
        ids, end = [], len(data) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def _encode_chunk(self, chunk: str) -> bytes:
        if (
            _LATIN_WORD.fullmatch(chunk)
            or len(pieces := self._split_pieces(chunk)) == 1
        ):
            return self._encode_piece(chunk)
        return b"".join([self._encoded[piece] for piece, _ in pieces])

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of a text. Special token strings are encoded as their own ids."""
        return b"".join(
            (
                struct.pack("<I", self._special[part])
                if index % 2
                else b"".join(map(self._encoded.__getitem__, _CHUNK.findall(part)))
            )
            for index, part in enumerate(self._split_special(text))
        )

    def close(self) -> None:
        """Release the caches so that a reused worker does not retain them in its next task."""
        del self._compatible, self._encoded


def _encoded(texts: pa.Array, encoder: Encoder) -> pa.Array:
    packed = [encoder.encode(text) for text in texts.to_pylist()]
    return list_array(
        np.frombuffer(b"".join(packed), "<i4"), [len(ids) // 4 for ids in packed]
    )


def _decode_batch(id_lists: pa.Array, tokens: list[bytes]) -> pa.Array:
    unknown_id = len(tokens)
    bytes_by_id = pa.array([*tokens, b""], pa.binary())
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = bytes_by_id.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    joined = pc.binary_join(
        list_array(token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pa.array(
        [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of each untruncated ``text``, without a shuffle.

    Null or empty text produces an empty array. Runtime is linear in text length, and duplicate
    rows are preserved.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Encoder(vocabulary)) as encoder:
            yield from (_encoded(texts, encoder) for texts in batches)

    use_small_batches(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every reference to ids.
    return docs.withColumn("ids", encode_udf.asNondeterministic()(sanitized_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(id_lists, tokens)

    use_small_batches(df.sparkSession)
    return df.withColumn("decoded", decode_udf("ids"))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` as in ``encode``, and a ``round_trip`` flag for whether they decode back to the text.

    This needs one Python worker per task, whereas ``encode`` followed by ``decode`` needs two.
    """

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode_and_verify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Encoder(vocabulary)) as encoder:
            for texts in batches:
                ids = _encoded(texts, encoder)
                round_trip = pc.equal(_decode_batch(ids, vocabulary.tokens), texts)
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    use_small_batches(docs.sparkSession)
    return with_struct_fields(docs, encode_and_verify_udf(sanitized_text()))
