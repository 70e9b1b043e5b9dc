"""Keyed permutation of an arbitrary integer range, using a Feistel network with cycle walking.

Follows Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from collections.abc import Callable
from hashlib import shake_256
from math import isqrt

_NUM_ROUNDS = 10


class KeyedCycle:
    """A keyed single-cycle permutation of ``range(size)``, so that no value maps to itself.

    Each combination of ``tweak`` and ``size`` gives an independent cycle under the same key.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        self._keyed = shake_256(
            shake_256(key).digest(32) + f"{tweak}:{size:x}:".encode()
        )

    def move(
        self, value: int, step: int, is_allowed: Callable[[int], bool] = lambda _: True
    ) -> int:
        """Return the next (``step=1``) or previous (``step=-1``) allowed value in the cycle."""
        position = self._permute(value, self._encrypt)
        while True:
            position = (position + step) % self._size
            if is_allowed(value := self._permute(position, self._decrypt)):
                return value

    def _permute(self, value: int, network: Callable[[int], int]) -> int:
        """Cycle-walk until the result is in range, as the network's domain is a perfect square."""
        value = network(value)
        while value >= self._size:
            value = network(value)
        return value

    def _encrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in range(_NUM_ROUNDS):
            left, right = (
                right,
                (left + self._scramble(round_index, right)) % self._side,
            )
        return left * self._side + right

    def _decrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in reversed(range(_NUM_ROUNDS)):
            left, right = (right - self._scramble(round_index, left)) % self._side, left
        return left * self._side + right

    def _scramble(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(bytes([round_index]) + half.to_bytes(self._width))
        return int.from_bytes(state.digest(self._width + 8))
