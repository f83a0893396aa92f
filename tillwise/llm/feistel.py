"""Keyed, format-preserving permutations of integer ranges and fixed-format strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

ROUNDS = 10

Symbol = TypeVar("Symbol")


class FeistelCipher:
    """A family of permutations, one per ``tweak`` and domain size, that require the key to compute or invert."""

    def __init__(self, key: bytes, tweak: str, inverse: bool = False) -> None:
        self._prefix = hashlib.sha256(key).digest() + tweak.encode()
        self._step = -1 if inverse else 1

    def _mask(self, size: int, round_no: int, half: int) -> int:
        n_bytes = size.bit_length() // 8 + 1
        message = (
            self._prefix
            + bytes([0, round_no])
            + size.to_bytes(n_bytes)
            + half.to_bytes(n_bytes)
        )
        return int.from_bytes(hashlib.shake_256(message).digest(n_bytes + 8))

    def _walk(self, value: int, size: int, forward: bool) -> int:
        """Cycle-walk the Feistel network on the smallest square domain covering ``size`` until the value is in range."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, modulus)
            for round_no in range(ROUNDS) if forward else reversed(range(ROUNDS)):
                if forward:
                    left, right = (
                        right,
                        (left + self._mask(size, round_no, right)) % modulus,
                    )
                else:
                    left, right = (
                        right - self._mask(size, round_no, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < size:
                return value

    def shift(self, value: int, size: int) -> int:
        """Return the successor of ``value`` in the keyed ordering of ``range(size)``, or its predecessor if inverted.

        Stepping along a single cycle, rather than encrypting directly, ensures that no value maps to itself.
        """
        return self._walk(
            (self._walk(value, size, forward=True) + self._step) % size,
            size,
            forward=False,
        )

    def shift_symbols(
        self, symbols: Sequence[Symbol], alphabets: Sequence[Sequence[Symbol]]
    ) -> list[Symbol]:
        """Permute a sequence of symbols as one mixed-radix number, keeping each symbol within its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.shift(value, math.prod(map(len, alphabets)))
        shifted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            shifted.append(alphabet[digit])
        return shifted[::-1]
