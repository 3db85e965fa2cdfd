"""Elias-Fano coding of non-decreasing sequences: about ``2 + log2(mean gap)`` bits per value, with random access."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_EVERY = 256
# Header fields: value count, low bits per value, and the word counts of the low-bit and high-bit arrays.
_HEADER = struct.Struct("<4I")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with padding so that reading two consecutive words is always in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")


def _unpack_bits(words: np.ndarray, width: int = 64) -> np.ndarray:
    return np.unpackbits(
        words.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of ``size`` values.

    The lowest ``width`` bits of each value are packed into ``lows``. For the high bits, value ``i`` sets bit
    ``i + (value >> width)`` of ``highs``. ``samples`` stores the position of every 256th set bit as a 32-bit integer.
    """

    size: int
    width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of fewer than 2**30 unsigned 64-bit values."""
        values = np.ascontiguousarray(values, "<u8")
        if not 0 < len(values) < 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding needs from 1 to 2**30 values that never fall."
            )
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        positions = (values >> width).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(positions[-1] + 1, bool)
        bits[positions] = True
        samples = positions[::_SAMPLE_EVERY].astype("<u4")
        return cls(
            len(values),
            width,
            _pack_bits(_unpack_bits(values, width)),
            _pack_bits(bits),
            samples,
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"The sequence has {self.size} values.")
        word_idx, shift = np.divmod((indices * self.width).astype(np.uint64), 64)
        lows = (
            self.lows[word_idx] >> shift | self.lows[word_idx + 1] << 1 << (63 - shift)
        ) & ((1 << self.width) - 1)
        return (self._select(indices) - indices).astype(np.uint64) << self.width | lows

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of each rank's set bit, skipping whole words by popcount from the preceding sample."""
        sample_idx, to_skip = np.divmod(ranks, _SAMPLE_EVERY)
        word_idx, shift = np.divmod(self.samples[sample_idx], 64)
        words = self.highs[word_idx] >> shift << shift
        active = np.arange(len(ranks))
        while len(active := active[np.bitwise_count(words[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(words[active])
            word_idx[active] += 1
            words[active] = self.highs[word_idx[active]]
        bit_offset = (
            np.cumsum(_unpack_bits(words), axis=1, dtype=np.uint8) > to_skip[:, None]
        ).argmax(axis=1)
        return 64 * word_idx.astype(np.int64) + bit_offset

    def to_bytes(self) -> bytes:
        """Serialize the header and the three arrays in little-endian byte order."""
        header = _HEADER.pack(self.size, self.width, len(self.lows), len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the next sequence from a stream of :meth:`to_bytes` outputs."""
        size, width, *n_words = _HEADER.unpack(stream.read(_HEADER.size))
        lows, highs = (np.frombuffer(stream.read(8 * n), "<u8") for n in n_words)
        return cls(
            size,
            width,
            lows,
            highs,
            np.frombuffer(stream.read(4 * -(-size // _SAMPLE_EVERY)), "<u4"),
        )
