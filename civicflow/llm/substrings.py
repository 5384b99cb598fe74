"""Removal of word sequences that already occurred earlier in the corpus.

Every run of ``length`` consecutive words of a document is a window, hashed the
Rabin-Karp way. A window is a repeat if the same words also start earlier: in a
document with a smaller id, or before it in the same document. Each word covered
by a repeat goes; overlapping repeats merge into maximal removal intervals.

Shuffling one row per window would move several times the corpus. Windows
therefore travel in runs: consecutive windows that share their minimiser, the
smallest hash among their ``ANCHOR``-word parts. Equal windows have equal
minimisers, so repeats meet in the group of one minimiser:

1. Per distinct run (all of its words), only the earliest occurrence can hold
   first windows; every other occurrence is repeated in full.
2. Earliest runs whose minimiser also occurs in another run are compared window
   by window.

Both steps return to the documents as short lists of positions, so texts are
shuffled once, by document. Rows null or without words have nothing to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm import words as W

#: Words in the part of a window whose smallest hash names its group.
ANCHOR = 8


def _leftmost_minima(x: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in every window of ``width`` values."""
    at, span = np.arange(len(x)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:len(at) - step], at[step:]
        at = np.where(x[right] < x[left], right, left)
        span += step
    return at


def _runs(batch: pa.RecordBatch, length: int, hasher: W.Hasher) -> dict[str, np.ndarray]:
    """Word spans and window runs of a batch: the run's row, first window (counted
    from the batch's first word), number of windows, minimiser and content hash."""
    data, offsets = W.buffers(batch.column("text"))
    begins, ends, first = W.word_spans(data, offsets)
    words = hasher.ranges(data, begins, ends)
    out = {"data": data, "offsets": offsets, "begins": begins, "ends": ends, "first": first, "words": words}
    n = max(0, len(words) - length + 1)
    stop = np.repeat(first[1:], np.diff(first))[:n]
    valid = np.arange(n) + length <= stop
    anchors = hasher.windows(words, min(ANCHOR, length))
    lowest = _leftmost_minima(anchors, length - min(ANCHOR, length) + 1)[:n]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (lowest[1:] != lowest[:-1])
    start = np.flatnonzero(new)
    size = np.add.reduceat(valid.astype(np.int64), start) if len(start) else start
    content = hasher.ranges(words, start, start + size + length - 1)
    out |= {"start": start, "size": size, "anchor": anchors[lowest[start]],
            "content": W.mix(content + (lowest[start] - start).astype(np.uint64)),
            "row": np.searchsorted(first, start, side="right") - 1}
    return out


def _earliest_runs(length: int):
    """Runs of a partition's texts; of equal ones only the earliest."""
    names = ["anchor", "content", "doc_id", "start"]

    def combined(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        anchor, content, doc, start = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, doc, content))
        c = content[order]
        order = order[np.concatenate([[True], c[1:] != c[:-1]])] if len(c) else order
        return pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (W.signed(anchor), W.signed(content), doc, start)], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, held = W.Hasher(1), [], 0
        for batch in batches:
            for part in W.slices(batch, "text"):
                r = _runs(part, length, hasher)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                parts.append([r["anchor"], r["content"], ids[r["row"]], (r["start"] - r["first"][r["row"]]).astype(np.int32)])
                held += len(r["start"])
                if held > 1_000_000:
                    yield combined(parts)
                    parts, held = [], 0
        if held:
            yield combined(parts)
    return work


def _removed(batch: pa.RecordBatch, r: dict, length: int) -> np.ndarray:
    """Flag per word: covered by a repeated window."""
    change = np.zeros(len(r["words"]) + 1, np.int64)
    firsts, sizes = _flat(batch.column("firsts"))
    keys = np.repeat(r["first"][:-1], sizes) + (firsts >> 1)
    again = ~np.isin(r["start"], keys)
    np.add.at(change, r["start"][again], 1)
    np.add.at(change, (r["start"] + r["size"] + length - 1)[again], -1)
    if "repeats" in batch.schema.names:
        repeats, sizes = _flat(batch.column("repeats"))
        at = np.repeat(r["first"][:-1], sizes) + repeats
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
    return np.cumsum(change[:-1]) > 0


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in row order, and each row's number of them."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), sizes


def _contested_windows(length: int):
    """Windows of the earliest runs whose minimiser has other runs too."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, second = W.Hasher(1), W.Hasher(2)
        for batch in batches:
            for part in W.slices(batch, "text"):
                r = _runs(part, length, hasher)
                firsts, sizes = _flat(part.column("firsts"))
                keys = (np.repeat(r["first"][:-1], sizes) + (firsts >> 1))[firsts & 1 == 1]
                pick = np.flatnonzero(np.isin(r["start"], keys))
                size = r["size"][pick]
                at = np.repeat(r["start"][pick] - np.cumsum(size) + size, size) + np.arange(size.sum())
                row = np.repeat(r["row"][pick], size)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(W.signed(hasher.ranges(r["words"], at, at + length))),
                     pa.array((second.ranges(r["words"], at, at + length) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(ids[row]), pa.array((at - r["first"][row]).astype(np.int32))],
                    ["one", "two", "doc_id", "start"])
    return work


def _cut(length: int, carry: bool, respace: bool):
    """Texts without their repeated words, and the removal intervals."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.Hasher(1)
        for batch in batches:
            for part in W.slices(batch, "text"):
                r = _runs(part, length, hasher)
                gone, first = _removed(part, r, length), r["first"]
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                # bytes of the kept words, each with the separator behind it but for a row's last
                kept = np.flatnonzero(~gone)
                last = np.ones(len(kept), bool)
                last[:-1] = row[kept[1:]] != row[kept[:-1]]
                low, high = int(r["offsets"][0]), int(r["offsets"][-1])
                change = np.zeros(high - low + 2, np.int8)
                begins, ends = r["begins"][kept] - low, r["ends"][kept] - low
                change[begins] += 1
                change[ends + ~last] -= 1
                keep = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
                raw = r["data"][low:high].copy()
                raw[ends[~last]] = 32
                if not respace:
                    whole = np.repeat(np.bincount(row[gone], minlength=part.num_rows) == 0, np.diff(r["offsets"]))
                    keep |= whole
                    raw = np.where(whole, r["data"][low:high], raw)
                total = np.concatenate([[0], np.cumsum(keep)])
                text = pa.LargeStringArray.from_buffers(
                    part.num_rows, pa.py_buffer(total[r["offsets"] - low].astype(np.int64)), pa.py_buffer(raw[keep]))
                # maximal intervals of removed words, cut at row borders
                new = gone.copy()
                new[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
                end = gone.copy()
                end[:-1] &= ~gone[1:] | (row[1:] != row[:-1])
                a, b = np.flatnonzero(new), np.flatnonzero(end) + 1
                owner = row[a]
                spans = pa.StructArray.from_arrays(
                    [pa.array((a - first[owner]).astype(np.int32)), pa.array((b - first[owner]).astype(np.int32))], ["begin", "end"])
                columns = [part.column("doc_id"), text.cast(pa.string()), pa.array(np.diff(first).astype(np.int64)),
                           W.lists(spans, np.bincount(owner, minlength=part.num_rows))]
                names = ["doc_id", "text", "n_words", "removed"]
                if carry:
                    columns, names = [*columns, part.column("row")], [*names, "row"]
                yield pa.RecordBatch.from_arrays(columns, names)
    return work


def remove_repeated_passages(docs: DataFrame, length: int = 20, carry: tuple[str, ...] = (), respace: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` (kept words joined by one space),
    ``n_words`` before the removal, and ``removed``, the intervals [begin, end) of
    removed words. Columns named in ``carry`` come along inside the struct ``row``,
    so their names cannot clash. Without ``respace``, texts that lose nothing keep
    their white space. Documents need a unique, non-null doc_id.
    """
    W.small_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    runs = (texts.mapInArrow(_earliest_runs(length), "anchor long, content long, doc_id long, start int")
            .repartition("anchor")
            .groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start")).alias("at"))
            .withColumn("contested", F.count("*").over(Window.partitionBy("anchor")) > 1))
    firsts = (runs.select(F.col("at.doc_id").alias("first_id"),
                          F.expr("at.start * 2 + int(contested)").alias("first"))
              .repartition("first_id").groupBy("first_id").agg(F.collect_list("first").alias("firsts")))
    rows = docs.select("doc_id", "text", *([F.struct(*carry).alias("row")] if carry else []))
    placed = rows.join(firsts, rows.doc_id == firsts.first_id, "left").drop("first_id")
    order = Window.partitionBy("one", "two").orderBy("doc_id", "start")
    repeats = (placed.select("doc_id", "text", "firsts")
               .mapInArrow(_contested_windows(length), "one long, two int, doc_id long, start int")
               .withColumn("place", F.row_number().over(order)).where("place > 1")
               .groupBy(F.col("doc_id").alias("again_id")).agg(F.collect_list("start").alias("repeats")))
    kind = f", row {rows.schema['row'].dataType.simpleString()}" if carry else ""
    return (placed.join(repeats, placed.doc_id == repeats.again_id, "left").drop("again_id")
            .mapInArrow(_cut(length, bool(carry), respace),
                        "doc_id long, text string, n_words long, removed array<struct<begin:int,end:int>>" + kind))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing 20-word sequences seen earlier leaves of every document: words
    before, words removed, and the SHA-256 of the remaining text."""
    cut = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words",
                      F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.begin)").alias("n_removed"),
                      F.sha2("text", 256).alias("kept_sha256"), "removed")
