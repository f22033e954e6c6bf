"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers.

A block stores `BLOCK_VALUES` values as deltas from the block minimum. Its bit width fits the delta at a given
percentile, so that a few outliers do not widen all the others; their upper bits are patched in from an
exception list. A block is a sequence of little-endian 32-bit words, packed least significant bit first:

    1 word                       the minimum value
    1 word                       width, exception width and number of exceptions, one byte each
    BLOCK_VALUES x width bits    the lower bits of every delta
    8 bits per exception         its position in the block
    exception width bits each    its upper bits
    zero padding to the next word boundary

Encoding and decoding are both vectorized across blocks.
"""

import math

import numpy as np

BLOCK_VALUES = 128
WIDTH_PERCENTILE = 90
WORD = np.dtype("<u4")

_HEADER_BITS = 64
_POSITION_BITS = 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _low_bit_mask(widths: np.ndarray | int) -> np.ndarray:
    return (np.int64(1) << widths) - 1


def _field_bit_offsets(
    starts: np.ndarray,
    width: np.ndarray,
    upper_width: np.ndarray,
    n_exceptions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each value's bit offset and, per exception, its block and the bit offsets of its position and upper bits."""
    value_offsets = 32 * starts + _HEADER_BITS
    position_offsets = value_offsets + BLOCK_VALUES * width
    upper_offsets = position_offsets + _POSITION_BITS * n_exceptions
    block_index = np.repeat(np.arange(len(starts)), n_exceptions)
    exception_index = (
        np.arange(len(block_index))
        - (np.cumsum(n_exceptions) - n_exceptions)[block_index]
    )
    return (
        value_offsets[:, None] + width[:, None] * np.arange(BLOCK_VALUES),
        block_index,
        position_offsets[block_index] + _POSITION_BITS * exception_index,
        upper_offsets[block_index] + upper_width[block_index] * exception_index,
    )


def encode(
    values: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the packed words and the word offset of each block.

    The last block is padded by repeating the last value.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_VALUES), mode="edge").reshape(
        -1, BLOCK_VALUES
    )
    sorted_blocks = np.sort(blocks, axis=1)
    block_min = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, max(math.ceil(BLOCK_VALUES * percentile / 100) - 1, 0)]
        - block_min
    )
    upper_width = _bit_length(sorted_blocks[:, -1] - block_min) - width
    deltas = (blocks - block_min[:, None]).astype(np.int64)
    is_exception = deltas > _low_bit_mask(width)[:, None]
    n_exceptions = is_exception.sum(axis=1)

    n_words = (
        _HEADER_BITS
        + BLOCK_VALUES * width
        + n_exceptions * (_POSITION_BITS + upper_width)
        + 31
    ) // 32
    starts = np.cumsum(n_words) - n_words
    value_offsets, block_index, position_offsets, upper_offsets = _field_bit_offsets(
        starts, width, upper_width, n_exceptions
    )

    # Use a 64-bit buffer so that a field crossing a word boundary can be written whole, then carried over.
    double_words = np.zeros(n_words.sum() + 1, np.int64)
    double_words[starts] = block_min
    double_words[starts + 1] = width | upper_width << 8 | n_exceptions << 16
    for bit_offset, field in (
        (value_offsets.ravel(), (deltas & _low_bit_mask(width)[:, None]).ravel()),
        (position_offsets, np.flatnonzero(is_exception) % BLOCK_VALUES),
        (upper_offsets, deltas[is_exception] >> width[block_index]),
    ):
        np.add.at(double_words, bit_offset >> 5, field << (bit_offset & 31))
    double_words[1:] |= double_words[:-1] >> 32
    return double_words[:-1].astype(WORD), starts


def decode(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode all values in the blocks of `words` that begin at the word offsets `starts`."""
    double_words = np.append(words, 0).astype(np.int64)
    double_words[:-1] |= double_words[1:] << 32

    def read_bits(bit_offset: np.ndarray, n_bits: np.ndarray | int) -> np.ndarray:
        return double_words[bit_offset >> 5] >> (bit_offset & 31) & _low_bit_mask(
            n_bits
        )

    width, upper_width, n_exceptions = (
        read_bits(32 * (starts + 1) + bit, 8) for bit in (0, 8, 16)
    )
    value_offsets, block_index, position_offsets, upper_offsets = _field_bit_offsets(
        starts, width, upper_width, n_exceptions
    )
    deltas = read_bits(value_offsets, width[:, None])
    deltas[block_index, read_bits(position_offsets, _POSITION_BITS)] |= (
        read_bits(upper_offsets, upper_width[block_index]) << width[block_index]
    )
    return (deltas.astype(WORD) + words[starts, None]).ravel()
