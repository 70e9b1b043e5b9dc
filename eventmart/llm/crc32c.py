"""Vectorized CRC-32C for batches of messages, which the standard library does not provide.

CRCs are linear: a message's CRC is the XOR of its blocks' CRCs, each shifted by the number of bytes
that follow it. This allows all blocks of all messages to be checksummed in parallel.
"""

from collections.abc import Sequence

import numpy as np

from eventmart.llm.chunks import offsets

# The Castagnoli polynomial in reflected bit order.
_POLYNOMIAL = np.uint32(0x82F63B78)
_BLOCK_BYTES = 128


def _apply_shift_table(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    state_bytes = np.ascontiguousarray(states, "<u4").view(np.uint8).reshape(-1, 4)
    shifted = table[0].take(state_bytes[:, 0])
    for byte_index in (1, 2, 3):
        shifted ^= table[byte_index].take(state_bytes[:, byte_index])
    return shifted.reshape(states.shape)


def _build_shift_tables() -> list[np.ndarray]:
    """Build lookup tables where table k advances each CRC state byte by 2**k zero bytes."""
    table = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    tables = [table]
    for _ in range(40):
        tables.append(_apply_shift_table(tables[-1], tables[-1]))
    return tables


_SHIFT_TABLES = _build_shift_tables()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    lengths = np.array([len(message) for message in messages], np.int64)
    n_blocks = lengths // _BLOCK_BYTES + 1
    # Left-padding is safe because zero bytes leave a zero CRC state unchanged.
    padding = (n_blocks * _BLOCK_BYTES - lengths).tolist()
    padded = b"".join(
        part for pair in zip(map(bytes, padding), messages) for part in pair
    )
    words = np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4)
    states = np.zeros(len(words), np.uint32)
    for word in words.T:
        states = _apply_shift_table(_SHIFT_TABLES[2], states ^ word)

    bounds = offsets(n_blocks)
    blocks_after = np.repeat(bounds[1:], n_blocks) - np.arange(1, len(words) + 1)
    crcs = np.bitwise_xor.reduceat(
        _shift_by_zero_bytes(states, blocks_after * _BLOCK_BYTES), bounds[:-1]
    )
    return ~(
        crcs
        ^ _shift_by_zero_bytes(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    )


def _shift_by_zero_bytes(states: np.ndarray, zero_bytes: np.ndarray) -> np.ndarray:
    for power in range(int(zero_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(zero_bytes >> power & 1)
        states[indices] = _apply_shift_table(_SHIFT_TABLES[power], states[indices])
    return states
