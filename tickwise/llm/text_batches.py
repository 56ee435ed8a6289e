"""Vectorised access to the texts of an Arrow batch: bounded parts, word hashes, code points.

Arrow hands a Python worker a batch of texts as one byte buffer with offsets. These helpers cut the
batch into parts of bounded size and compute features over the whole part with NumPy, so the cost per
word is some nanoseconds and memory doesn't follow the length of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, PART_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), PART_BYTES + 1)


def byte_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of at most PART_BYTES as (bytes, start of each piece, row of each piece).

    A text longer than a part is cut after the last white space that fits, or where the part ends if it
    has none. Null and empty texts have no piece.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    filled = np.flatnonzero(np.diff(offsets) * np.asarray(texts.is_valid()))
    starts, rows, first = [], [], None
    for row in filled.tolist():
        begin, end = int(offsets[row]), int(offsets[row + 1])
        while begin < end:
            if first is None or begin != last or end - first > PART_BYTES:
                if starts:
                    yield data[first:last], np.array(starts), np.array(rows)
                starts, rows, first = [], [], begin
            stop = end
            if end - first > PART_BYTES:
                stop = first + PART_BYTES
                blanks = np.flatnonzero(data[stop - 4096 : stop] <= 32)
                stop = stop - 4096 + int(blanks[-1]) + 1 if len(blanks) else stop
            starts.append(begin - first)
            rows.append(row)
            begin = last = stop
    if starts:
        yield data[first:last], np.array(starts), np.array(rows)


def token_hashes(
    part: np.ndarray, starts: np.ndarray, kinds: np.ndarray, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of a part, in order, and the piece that holds each.

    kinds gives the kind of each of the 256 bytes. A token is a longest run of bytes of one kind other
    than 0 within a piece. Equal tokens have equal 64-bit hashes.
    """
    kind = kinds[part]
    change = np.empty(len(part) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[starts] = True
    edges = np.flatnonzero(change)
    begins, ends = edges[:-1], edges[1:]
    keep = kind[begins] != 0
    begins, ends = begins[keep], ends[keep]
    if stem:
        ends = np.minimum(ends, begins + stem)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(part)], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * _INVERSES[begins]
    return mixed(hashes), np.searchsorted(starts, begins, side="right") - 1


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit spread over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_kinds() -> np.ndarray:
    """Kinds for token_hashes: letters, digits and all non-ASCII bytes form words; the rest separates."""
    kinds = np.zeros(256, np.uint8)
    kinds[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = 1
    return kinds


def word_and_mark_kinds() -> np.ndarray:
    """Kinds for token_hashes: words as in word_kinds, and runs of punctuation as tokens of their own."""
    kinds = word_kinds()
    kinds[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
    return kinds
