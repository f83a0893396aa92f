"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Longest-match-first normally rescans a word after every piece. Here each node of the vocabulary trie
stores a failure link to the node where matching resumes, and the number of pieces emitted when
following that link (Song et al., "Fast WordPiece Tokenization", 2021). Each character is read once.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillwise.llm.batches import BoundedCache
from tillwise.llm.columns import sanitized_text, with_struct_fields
from tillwise.llm.execution import use_small_batches

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_PUNCTUATION = r"\p{P}" + regex.escape(string.punctuation)
_PRETOKENIZE_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1
# Pack a word's token count and unknown count into one integer so that a text can be summed in a single pass.
_UNKNOWN_INCREMENT = 1 << 32


def read_vocabulary(path: str | Path) -> list[str]:
    """Read a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece entries with the word-start marker become word-initial pieces and the rest become
    continuation pieces; single characters are used as both.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    continuations = [piece for piece in pieces if "▁" not in piece]
    initial_pieces = [
        piece[1:] for piece in pieces if piece.rfind("▁") == 0 and len(piece) > 1
    ]
    return sorted(
        {
            *initial_pieces,
            *(piece for piece in continuations if len(piece) == 1),
            *(CONTINUATION_PREFIX + piece for piece in continuations),
        }
    )


class LongestMatchAutomaton:
    """A WordPiece trie with failure links and the number of pieces each link emits (failure pops)."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure, self._pops = [_DEAD_END] * len(self._children), [0] * len(
            self._children
        )
        queue = deque((_WORD_START, _WORD_INSIDE))
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _WORD_INSIDE, 1
                    continue
                link = self._failure[parent]
                pops = self._pops[parent]
                while link != _DEAD_END and character not in self._children[link]:
                    link, pops = self._failure[link], pops + self._pops[link]
                if link != _DEAD_END:
                    self._failure[node], self._pops[node] = (
                        self._children[link][character],
                        pops,
                    )

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _WORD_INSIDE if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def length(self, pretoken: str) -> int | None:
        """Return the number of pieces in a non-empty string, or None if longest-match-first cannot tokenize it."""
        children = self._children
        failure = self._failure
        pops = self._pops
        node, total = _WORD_START, 0
        for character in pretoken:
            while character not in children[node]:
                node, total = failure[node], total + pops[node]
                if node == _DEAD_END:
                    return None
            node = children[node][character]
        while node not in (_WORD_INSIDE, _DEAD_END):
            node, total = failure[node], total + pops[node]
        return total if node == _WORD_INSIDE else None


def count(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full ``text`` without a shuffle.

    Text is pre-tokenized on whitespace and around each punctuation mark, preserving case. A pre-token
    that cannot be tokenized with the vocabulary counts as one unknown token; there is no length limit.
    Null or blank text gets zero counts, and duplicate rows are preserved.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def compute_packed_counts(word: bytes) -> int:
        return sum(
            automaton.length(pretoken) or _UNKNOWN_INCREMENT + 1
            for pretoken in _PRETOKENIZE_PATTERN.findall(word.decode())
        )

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_cached_counts = BoundedCache(compute_packed_counts).__getitem__
        for texts in batches:
            word_lists = map(bytes.split, texts.cast(pa.binary()).to_pylist())
            sums = np.array(
                [
                    (len(words), sum(map(get_cached_counts, words)))
                    for words in word_lists
                ],
                np.int64,
            ).reshape(-1, 2)
            n_unknown, n_tokens = np.divmod(sums[:, 1], _UNKNOWN_INCREMENT)
            yield pa.StructArray.from_arrays(
                [sums[:, 0], n_tokens, n_unknown], COUNT_COLUMNS
            )

    use_small_batches(docs.sparkSession)
    return with_struct_fields(docs, count_tokens_udf(sanitized_text()))


def aggregate_token_counts(
    doc_counts: DataFrame, by: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Sum the counts per group and add the average ``tokens_per_word`` (null for groups with no words)."""
    sums = doc_counts.groupBy(*by).agg(
        F.count("*").alias("n_documents"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return sums.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))
