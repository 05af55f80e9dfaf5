"""Keyed permutations of arbitrary integer ranges, used for format-preserving encryption."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

_FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving cipher. Set `backwards` to decrypt values that were encrypted with the same key."""

    key: bytes
    backwards: bool = False

    def __repr__(self) -> str:
        return f"Cipher(backwards={self.backwards})"

    def number(self, value: int, size: int, domain: str) -> int:
        """Map `value` to another integer in [0, size). Each (`domain`, `size`) pair has its own permutation.

        The key orders the range into a single cycle and each value maps to its successor, so there are no fixed points.
        """
        position = self._permute(value, size, domain, undo=False) + (
            -1 if self.backwards else 1
        )
        return self._permute(position % size, size, domain, undo=True)

    def fields(
        self, values: Sequence, choices: Sequence[Sequence], domain: str
    ) -> list:
        """Replace each value with one of its field's `choices`, permuting all fields as one mixed-radix integer."""
        number = 0
        for value, alphabet in zip(values, choices, strict=True):
            number = number * len(alphabet) + alphabet.index(value)
        number = self.number(number, math.prod(map(len, choices)), domain)
        replacements = []
        for alphabet in reversed(choices):
            number, digit = divmod(number, len(alphabet))
            replacements.append(alphabet[digit])
        return replacements[::-1]

    def _permute(self, value: int, size: int, domain: str, undo: bool) -> int:
        """Apply a Feistel network over the smallest perfect square >= `size`, cycle-walking back into [0, size)."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hasher = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{domain}/{size:x}/".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(f"{round_index}/{half:x}".encode())
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 9))

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_FEISTEL_ROUNDS):
                if undo:
                    left, right = (
                        right - round_function(_FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value
