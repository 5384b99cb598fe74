"""Passages of benchmark items inside documents, with a few edits allowed.

Texts are compared with A-Z in lower case and white-space runs as one space. An item
of n bytes may differ by k = ``EDITS`` * n insertions, deletions and replacements.
By the q-gram lemma such a copy shares at least n - q + 1 - k * q of the item's
q-grams, all within k neighbouring diagonals (position in the document minus position
in the item). Diagonals are cut into overlapping bands twice as wide, so one band
sees them all; bands with enough shared q-grams are aligned within their band.

Items are held by every task in shards of bounded size; documents are scanned once
per shard and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W

Q = 8
EDITS = 0.1
#: Item text that a task holds at once, in characters.
SHARD = 8_000_000
#: Items and regions aligned at once.
PAIRS = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def _normal(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with single spaces, and where each came from."""
    data = _LOWER[data]
    space = data == 32
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    at = np.flatnonzero(keep)
    return data[at], at


def _grams(data: np.ndarray) -> np.ndarray:
    """All runs of eight bytes as numbers."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        if len(x) <= step:
            return x[:0]
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    return x


def align(items: list[np.ndarray], regions: list[np.ndarray], anchored: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the fewest edits that turn it into a part of its region, and the
    part's end. Only diagonals from 0 to the difference of lengths are followed.
    ``anchored`` parts begin where the region does. All pairs advance together, one
    byte of the items at a time."""
    sizes = np.array([len(x) for x in items])
    widths = np.array([len(x) for x in regions]) - sizes + 1
    longest, widest = int(sizes.max()), int(widths.max())
    item, text = np.zeros((longest, len(items)), np.uint8), np.zeros((longest + widest, len(items)), np.uint8)
    for k, (x, y) in enumerate(zip(items, regions)):
        item[:len(x), k], text[:len(y), k] = x, y
    each = np.arange(widest, dtype=np.int32)[:, None]
    # a pair's last diagonal takes nothing from those of wider pairs
    border = np.where(each >= widths - 1, 1 << 28, 1).astype(np.int32)[:-1]
    cost = np.repeat(each if anchored else 0 * each, len(items), axis=1)
    last = cost.copy()
    ends = {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes)}
    for i in range(longest):
        step = cost + (text[i:i + widest] != item[i])
        if i:
            np.minimum(step[:-1], cost[1:] + border, out=step[:-1])
        cost = np.minimum.accumulate(step - each, axis=0) + each
        if i + 1 in ends:
            last[:, ends[i + 1]] = cost[:, ends[i + 1]]
    last[each >= widths] = 1 << 28
    best = last.argmin(axis=0)
    return last[best, np.arange(len(items))], sizes + best


class Items:
    """Benchmark items indexed by their q-grams."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids, self.texts = [], []
        for i, text in rows:
            normal = _normal(np.frombuffer((text or "").strip().encode(), np.uint8))[0]
            if len(normal) >= Q:
                self.ids.append(i)
                self.texts.append(normal)
        sizes = np.array([len(x) for x in self.texts], np.int64)
        # short items get as many edits as still leave one q-gram to share
        self.edits = np.minimum((sizes * EDITS).astype(np.int64), (sizes - Q) // Q)
        self.needed = sizes - Q + 1 - self.edits * Q
        self.sizes, self.half = sizes, self.edits + 1
        grams = [_grams(x) for x in self.texts]
        item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        place = np.concatenate([np.arange(len(x)) for x in grams]) if grams else item
        grams = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.bits = max(16, 4 + len(self.grams).bit_length())
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[self._slot(self.grams)] = True

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def regions(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items and the parts of the text where enough q-grams meet in a band."""
        grams = _grams(data)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        found = np.searchsorted(self.grams, grams[at])
        found[found == len(self.grams)] = 0
        real = self.grams[found] == grams[at] if len(self.grams) else np.zeros(len(at), bool)
        at, found = at[real], found[real]
        count = self.first[found + 1] - self.first[found]
        posting = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[posting]
        diagonal = np.repeat(at, count) - self.place[posting] + (1 << 30)
        half = self.half[item]
        for shift in (0, 1):
            band = (diagonal + shift * half) // (2 * half)
            # a hashed count is never below the true one: only bands that may have enough are sorted
            slot = (item * 40_503 + band) & 0xFFFFF
            maybe = np.bincount(slot, minlength=1 << 20)[slot] >= self.needed[item]
            keys, which = np.unique(item[maybe] << 32 | band[maybe], return_inverse=True)
            # repeats in the text count once: the lemma is about places of the item
            number = np.bincount(np.unique(which << 24 | self.place[posting[maybe]]) >> 24, minlength=len(keys))
            items = keys >> 32
            for k in np.flatnonzero(number >= self.needed[items]):
                i, low = int(items[k]), int(keys[k] & 0xFFFFFFFF)
                begin = (2 * low - shift) * int(self.half[i]) - (1 << 30)
                yield i, begin, begin + 2 * int(self.half[i]) + int(self.sizes[i])


def _matches(rows: list[tuple[int, str]]):
    def in_text(items: Items, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        base = int(offsets[0])
        normal, source = _normal(data[base:int(offsets[-1])])
        borders = np.searchsorted(source, offsets - base)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        unsure = []
        for i, begin, end in items.regions(normal):
            item = items.texts[i]
            low, high = np.searchsorted(borders, [max(begin, 0), max(0, min(end, len(normal)) - 1)], side="right") - 1
            for row in range(int(low), int(high) + 1):
                if (row, i) in best:
                    continue
                a, b = max(begin, int(borders[row])), min(end, int(borders[row + 1]))
                region = normal[a:b]
                at = region.tobytes().find(item.tobytes())
                if at >= 0:
                    best[row, i] = 0, int(source[a + at]) + base, int(source[a + at + len(item) - 1]) + base + 1
                elif len(region):
                    # room for deletions at a text's borders
                    room = int(items.edits[i])
                    left = min(a - begin, room)
                    right = max(0, len(item) + room - left - len(region))
                    unsure.append((row, i, a, b, left, np.pad(region, (left, right))))
        unsure = sorted((x for x in unsure if (x[0], x[1]) not in best), key=lambda x: (items.sizes[x[1]], len(x[5])))
        for k in range(0, len(unsure), PAIRS):
            pairs = unsure[k:k + PAIRS]
            edits, stops = align([items.texts[x[1]] for x in pairs], [x[5] for x in pairs])
            near = [(*x, int(e), int(stop)) for x, e, stop in zip(pairs, edits, stops) if e <= items.edits[x[1]]]
            if not near:
                continue
            back = [np.pad(x[5][:x[7]][::-1], (0, max(0, int(items.sizes[x[1]]) - x[7]))) for x in near]
            _, lengths = align([items.texts[x[1]][::-1] for x in near], back, anchored=True)
            for (row, i, a, b, left, _, e, stop), length in zip(near, lengths):
                if (row, i) not in best or e < best[row, i][0]:
                    start, stop = max(0, stop - int(length) - left), min(max(stop - left, 1), b - a)
                    best[row, i] = e, int(source[a + start]) + base, int(source[a + stop - 1]) + base + 1
        return best

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(rows)
        for batch in batches:
            for part in W.slices(batch, "text"):
                data, offsets = W.buffers(part.column("text"))
                best = in_text(items, data, offsets) if len(data) else {}
                if best:
                    length = lambda a, b: len(data[a:b].tobytes().decode(errors="ignore"))
                    found = [(part.column("doc_id")[row].as_py(), items.ids[i], length(offsets[row], a),
                              length(offsets[row], b), edits) for (row, i), (edits, a, b) in sorted(best.items())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in zip(*found)], ["doc_id", "item_id", "begin", "end", "edits"])
    return work


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, the best
    passage [``begin``, ``end``) in characters and its number of ``edits``. Clean
    documents have no row. Null and empty texts match nothing, and neither do items
    of fewer than eight bytes. Other columns are not read.
    """
    W.small_batches(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards, out = 1 + total // SHARD, None
    for shard in range(shards):
        rows = [tuple(x) for x in items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).collect()]
        found = docs.select("doc_id", "text").mapInArrow(
            _matches(rows), "doc_id long, item_id long, begin long, end long, edits long")
        out = found if out is None else out.unionByName(found)
    return out


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
