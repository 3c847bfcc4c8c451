"""Vectorised CRC-32C for batches of byte strings.

Because the checksum is linear, all strings can be split into blocks that are processed in parallel. Each
block's remainder is then advanced by the number of bytes that follow it in its string.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from fleetgauge.llm.batches import lengths_to_offsets, ranges

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord uses to mask checksums.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_BLOCK_BYTES = 64


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each byte string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    # Left-padding is safe because leading zeros do not change a zero register.
    padded = b"".join(
        string.rjust((len(string) // _BLOCK_BYTES + 1) * _BLOCK_BYTES, b"\0")
        for string in strings
    )
    blocks = np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4)
    remainders = np.zeros(len(blocks), np.uint32)
    for column in blocks.T:
        remainders = _apply(_zero_bytes_table(2), remainders ^ column)

    block_counts = lengths // _BLOCK_BYTES + 1
    remainders = _feed_zero_bytes(
        remainders, -_BLOCK_BYTES * ranges(1 - block_counts, block_counts)
    )
    initial = _feed_zero_bytes(np.full(len(strings), 2**32 - 1, np.uint32), lengths)
    return ~(
        np.bitwise_xor.reduceat(remainders, lengths_to_offsets(block_counts)[:-1])
        ^ initial
    )


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Compute masked (rotated and offset) checksums, which stay reliable for data with embedded checksums."""
    checksums = crc32c(strings)
    return (checksums >> 15 | checksums << 17) + _MASK_DELTA


def _feed_zero_bytes(registers: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Advance each CRC register in place by the corresponding number of zero bytes."""
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts >> power & 1)
        registers[indices] = _apply(_zero_bytes_table(power), registers[indices])
    return registers


@cache
def _zero_bytes_table(power: int) -> np.ndarray:
    """Build the lookup table that advances a register by ``2 ** power`` zero bytes, for its low and high halves."""
    if power:
        return _apply(_zero_bytes_table(power - 1), _zero_bytes_table(power - 1))
    registers = np.arange(2**16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(8):
        registers = registers >> 1 ^ (registers & 1) * _POLYNOMIAL
    return registers


def _apply(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return table[0].take(registers & 0xFFFF) ^ table[1].take(registers >> 16)
