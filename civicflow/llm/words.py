"""Words of Arrow text columns as arrays of 64-bit hashes, without Python strings.

A word is a maximal run of bytes other than space and tab .. carriage return.
Hashes are polynomials modulo 2**64 read off running sums, so a batch costs a
few array passes whatever its words are. ``seed`` picks one of several
independent hash functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes or values hashed at once: bounds the temporary arrays for very long texts.
BLOCK = 1 << 20

#: Bytes of words: anything but white space, or letters, digits and all beyond ASCII.
SOLID = np.ones(256, bool)
SOLID[[32, 9, 10, 11, 12, 13]] = False
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Keep Arrow batches of texts small enough for a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes ranges of bytes (``table`` lookups) and of word hashes."""

    def __init__(self, seed: int = 1, lower: bool = False):
        values = np.arange(256, dtype=np.uint64)
        if lower:
            values[65:91] += np.uint64(32)
        self.table = mix(values + np.uint64(1 + 1000 * seed))
        self.base = int(mix(np.array([seed], np.uint64))[0]) | 1
        self.inverse = pow(self.base, -1, 1 << 64)
        self._up = self._down = np.ones(1, np.uint64)

    def ranges(self, values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range [begin, end) of bytes or of word hashes; begins and
        ends both ascend."""
        out = np.empty(len(begins), np.uint64)
        at = 0
        while at < len(begins):
            to = max(at + 1, int(np.searchsorted(ends, begins[at] + BLOCK, side="right")))
            low, high = int(begins[at]), int(ends[to - 1])
            if len(self._up) <= high - low:
                size = max(2 * len(self._up), high - low + 1)
                self._up, self._down = _powers(self.base, size), _powers(self.inverse, size)
            part = values[low:high]
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum((self.table[part] if part.dtype == np.uint8 else part) * self._up[:high - low], out=total[1:])
            b, e = begins[at:to] - low, ends[at:to] - low
            out[at:to] = (total[e] - total[b]) * self._down[b]
            at = to
        return mix(out)

    def windows(self, words: np.ndarray, length: int) -> np.ndarray:
        """Rabin-Karp hash of every run of ``length`` consecutive word hashes."""
        starts = np.arange(max(0, len(words) - length + 1))
        return self.ranges(words, starts, starts + length)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    if where is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), offsets.astype(np.int64)


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of every word, and the index of each row's first word
    (one more entry than rows)."""
    low, high = int(offsets[0]), int(offsets[-1])
    solid = np.zeros(high - low + 2, bool)
    solid[1:-1] = kind[data[low:high]]
    cut = np.zeros(high - low + 1, bool)
    cut[offsets - low] = True
    begins = np.flatnonzero(solid[1:] & (~solid[:-1] | cut)) + low
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut)) + low
    return begins, ends, np.searchsorted(begins, offsets)


def slices(batch: pa.RecordBatch, column: str, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts add up to about ``size`` bytes, a row at least."""
    if not batch.num_rows:
        return
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive values as one list per row, given the rows' sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed longs."""
    return x.view(np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that no key is spread over two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield _joined([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
