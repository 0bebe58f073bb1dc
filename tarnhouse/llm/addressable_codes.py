"""Directly addressable codes: variable-length integers with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013). Each
value is split into chunks of bits, least significant first. Level k stores the k-th chunk of every value
that has one, plus a continuation bitmap. The rank of a value's bit in that bitmap is its index in the next
level, and a directory of cumulative counts answers rank queries without a scan.

Layout, in little-endian 64-bit words: the number of levels; each level's chunk width and count; then for
each level its packed chunks and, for all but the last, its bitmap and its rank directory.
"""

from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")

# With an even width of up to 16 bits, a group of four chunks is byte-aligned and fits in one word.
CHUNK_WIDTHS = range(2, 17, 2)
_CHUNKS_PER_GROUP = 4

# The rank directory stores the number of set bits before each block of this many words.
_WORDS_PER_BLOCK = 8
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK


def encode(values: np.ndarray) -> bytes:
    """Encode a uint32 array using the chunk widths that minimize the encoded size."""
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values & np.uint32(2**width - 1), width))
        if level < len(widths):
            values = values >> np.uint32(width)
            has_next = values != 0
            sections += _build_rank_bitmap(has_next)
            values = values.compress(has_next)
    return b"".join([np.array(header, WORD_DTYPE).tobytes(), *sections])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize total size, including bitmaps and directories, by dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_offset: dict[int, tuple[float, list[int]]] = {}
    for bit_offset in reversed(range(0, max_bits, CHUNK_WIDTHS.step)):
        n_remaining = (
            np.count_nonzero(values >= 2**bit_offset) if bit_offset else len(values)
        )
        candidates = []
        for width in CHUNK_WIDTHS:
            tail_cost, tail_widths = best_by_offset.get(bit_offset + width, (0.0, []))
            overhead_bits = 1 + 1 / _WORDS_PER_BLOCK if tail_widths else 0
            candidates.append(
                (
                    n_remaining * (width + overhead_bits) + tail_cost,
                    [width, *tail_widths],
                )
            )
        best_by_offset[bit_offset] = min(candidates)
    return best_by_offset[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        windows = np.ndarray(self.chunks.nbytes - 3, "<u4", self.chunks, strides=1)
        return (
            windows[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint32)
        ) & np.uint32(2**self.width - 1)

    def all_chunks(self) -> np.ndarray:
        groups = np.ndarray(
            _group_count(self.count), WORD_DTYPE, self.chunks, strides=self.width // 2
        ).copy()
        chunks = np.empty((len(groups), _CHUNKS_PER_GROUP), np.uint32)
        for slot in range(_CHUNKS_PER_GROUP):
            chunks[:, slot] = (groups >> np.uint64(slot * self.width)) & np.uint64(
                2**self.width - 1
            )
        return chunks.ravel()[: self.count]

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices >> 6] >> (indices & 63).astype(np.uint64)
        ) & np.uint64(1) == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        block, word = np.divmod(indices >> 6, _WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _WORDS_PER_BLOCK)[block])
        in_block = (popcounts * (np.arange(_WORDS_PER_BLOCK) < word[:, None])).sum(
            axis=1
        )
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        return (
            self.directory[block]
            + in_block
            + np.bitwise_count(self.bitmap[indices >> 6] & mask)
        ).astype(np.int64)


class DirectlyAddressableCodes:
    """A view over the output of :func:`encode`. With a memory-mapped file, only the accessed pages are read."""

    def __init__(self, words: np.ndarray) -> None:
        n_levels = int(words[0])
        offset = 1 + 2 * n_levels
        self._levels: list[_Level] = []
        for level, (width, count) in enumerate(
            words[1:offset].reshape(-1, 2).tolist(), 1
        ):
            n_blocks = _block_count(count) if level < n_levels else 0
            sections = []
            for length in (
                _packed_word_count(count, width),
                n_blocks * _WORDS_PER_BLOCK,
                n_blocks,
            ):
                sections.append(words[offset : offset + length])
                offset += length
            self._levels.append(_Level(width, count, *sections))

    def __len__(self) -> int:
        return self._levels[0].count

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices without decoding any others."""
        values = np.zeros(len(indices), np.uint32)
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << np.uint32(shift)
            if level is not self._levels[-1]:
                has_next = level.continues(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return values

    def all(self) -> np.ndarray:
        """Decode all values in order. Each level is read sequentially, so no rank queries are needed."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.count, bitorder="little"
            ).view(bool)
            high_bits = values << np.uint32(level.width)
            values = level.all_chunks()
            values[np.flatnonzero(has_next)] |= high_bits
        return values


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    groups = np.zeros(_group_count(len(chunks)), WORD_DTYPE)
    for slot in range(_CHUNKS_PER_GROUP):
        column = chunks[slot::_CHUNKS_PER_GROUP]
        groups[: len(column)] |= column.astype(WORD_DTYPE) << np.uint64(slot * width)
    packed_bytes = np.ndarray(
        len(groups), f"V{width // 2}", groups, strides=WORD_DTYPE.itemsize
    )
    return packed_bytes.tobytes().ljust(
        _packed_word_count(len(chunks), width) * WORD_DTYPE.itemsize, b"\0"
    )


def _build_rank_bitmap(flags: np.ndarray) -> list[bytes]:
    bitmap = (
        np.packbits(flags, bitorder="little")
        .tobytes()
        .ljust(_block_count(len(flags)) * _BITS_PER_BLOCK // 8, b"\0")
    )
    popcounts = (
        np.bitwise_count(np.frombuffer(bitmap, WORD_DTYPE))
        .reshape(-1, _WORDS_PER_BLOCK)
        .sum(axis=1)
    )
    return [bitmap, (np.cumsum(popcounts) - popcounts).astype(WORD_DTYPE).tobytes()]


def _group_count(count: int) -> int:
    return -(-count // _CHUNKS_PER_GROUP)


def _block_count(count: int) -> int:
    return -(-count // _BITS_PER_BLOCK)


def _packed_word_count(count: int, width: int) -> int:
    """Return the size of the packed chunks in words, padded so a full word can be read at the last chunk."""
    return _group_count(count) * _CHUNKS_PER_GROUP * width // 64 + 2
