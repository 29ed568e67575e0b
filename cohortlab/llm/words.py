"""Words, word hashes and shingle sets of whole Arrow text columns, computed with array operations.

Tasks hand over the text column of an Arrow batch; :func:`blocks` cuts it at row borders into
pieces of about ``BLOCK_BYTES`` so that the working arrays stay small whatever the batch holds.
All word classes used here end at ASCII bytes, so working on UTF-8 bytes gives the same words as
working on code points. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MUL = np.uint64(0x9E3779B97F4A7C15)


def class_table(ascii_chars: str, others: bool, invert: bool = False) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in ascii_chars]] = True
    table[128:] = others
    return ~table if invert else table


#: everything but ASCII white space: [^\x20\x09-\x0D]
NOT_SPACE = class_table(" \t\n\x0b\x0c\r", False, invert=True)
#: ASCII letters and digits and every non-ASCII character
ALNUM = class_table("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (a finalizer of multiply and xor-shift steps)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


_INVERSE = np.uint64(pow(int(_MUL), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Powers of the multiplier and of its inverse, as long as the longest block so far."""

    up = powers(_MUL, 1)
    down = powers(_INVERSE, 1)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running polynomial over the whole block."""
    if len(data) >= len(_Tables.up):
        n = max(len(data) + 1, BLOCK_BYTES + 1)
        _Tables.up, _Tables.down = powers(_MUL, n), powers(_INVERSE, n)
    running = np.zeros(len(data) + 1, np.uint64)
    value = (_BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE)[data]
    value *= _Tables.up[: len(data)]
    np.cumsum(value, out=running[1:])
    return mix((running[end] - running[start]) * _Tables.down[start] + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each row's offsets into them."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, off, data = column.buffers()
    offsets = np.frombuffer(off, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive row ranges of about ``block_bytes`` bytes."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    row, n = 0, len(column)
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a block: byte start, byte length, hash and row, in text order; ``first`` has each row's first word."""

    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, word_class: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Split a block into words of a byte class; ``lower`` folds A-Z before hashing."""
    inside = word_class[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    begins[:-1] = inside[:-1] & ~(inside[1:] & ~begins[1:])
    begins[-1:] = inside[-1:]
    end = np.flatnonzero(begins) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end - start, span_hashes(data, start, end, lower), row, first)


def shingle_sets(found: Words, n_rows: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending, and the offsets of each row's set.

    A shingle is ``size`` consecutive words; a row with fewer words has its whole sequence as
    its only shingle, and a row without words has none.
    """
    count = np.diff(found.first)
    h = found.hash
    total = len(h)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(n_rows + 1, np.int64)
    left = found.first[1:][found.row] - np.arange(total)  # words from here to the row's end
    value = np.zeros(total, np.uint64)
    for k in range(size):
        part = h[k:] * np.uint64(powers(_MUL, size + 1)[k + 1])
        value[: total - k] += np.where(left[: total - k] > k, part, np.uint64(0))
    keep = (left >= size) | ((count[found.row] < size) & (left == count[found.row]))
    value, row = mix(value[keep] + np.minimum(left[keep], size).astype(np.uint64)), found.row[keep]
    edges = np.searchsorted(row, np.arange(n_rows + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    new[edges[:-1][edges[:-1] < len(value)]] = True
    return value[new], np.concatenate(([0], np.cumsum(new)))[edges]
