"""Word and n-gram hashing of whole Arrow text columns with numpy.

The functions run inside Spark's Arrow-batch functions. Texts are read as UTF-8 bytes, ASCII
letters are lower-cased, and a word is a maximal run of the bytes a word table marks. Words are
hashed to 64 bits; equal words always get equal hashes.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 17
#: Returns the free part of the C heap, where numpy keeps its arrays, to the system; glibc only.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
_ODD = 0x9E3779B97F4A7C15


def _table(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Words end at ASCII white space only.
SPACED = _table([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of non-ASCII characters.
ALPHANUMERIC = _table([b for b in range(0x80) if not chr(b).isalnum()])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_POWER = np.cumprod(np.full(_PIECE + 1, _ODD, dtype=np.uint64))
_INVERSE = np.cumprod(np.full(_PIECE + 1, pow(_ODD, -1, 1 << 64), dtype=np.uint64))


class Words(NamedTuple):
    """Words of a text column: row i has the words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def release_memory() -> None:
    """Return what Arrow and numpy no longer use to the system."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def frees_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function over a task's Arrow batches, which returns unused memory to the system at its end.

    Spark keeps Python workers for later tasks. Without this, each of them holds on to its largest task's memory.
    """

    @wraps(run)
    def wrapped(batches):
        yield from run(batches)
        release_memory()

    return wrapped


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in row slices of about ``limit`` text bytes; a longer text has its own slice."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's start in them, with one closing entry."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, table: np.ndarray = SPACED) -> Words:
    """Every word of every row, hashed."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = table[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    first[edge] = inside[1:-1][edge]
    last[edge - 1] = inside[1:-1][edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        end = int(np.searchsorted(ends, base + _PIECE, side="right"))
        if end <= at:
            digest = hashlib.blake2b(data[base : ends[at]].tobytes(), digest_size=8).digest()
            hashes[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        span = data[base : ends[end - 1]]
        total = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[span] * _POWER[: len(span)], out=total[1:])
        s, e = starts[at:end] - base, ends[at:end] - base
        hashes[at:end] = (total[e] - total[s]) * _INVERSE[s]
        at = end
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive hashes; order within a run matters."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(hashes) - n + 1
    out = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + size]
    return mix(out + np.uint64(n))


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from joined values and each row's length."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, type=kind))
