"""Packing of tokenised documents into training sequences of a fixed capacity.

A document's tokens end with ``END``. Only documents longer than a sequence are
cut: into full pieces, of which the first may be shorter. Pieces are then placed by
bounded-space online best fit: each goes to the open sequence with the least free
space that still holds it, found in a bitset keyed by free space; when more than
``OPEN`` sequences are open, the fullest closes. Pieces reach each packing task
longest first, which leaves the short ones to fill the gaps.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W
from civicflow.llm.tokens import ColumnTokenizer, column_tokenizer
from civicflow.session import work_dir

CAPACITY = 2048
#: Token that ends every document.
END = 0
#: Sequences open at once in a packing task.
OPEN = 1 << 16
#: Pieces per packing task; each task leaves at most a few sequences half empty.
PER_TASK = 200_000


def _cut(path: str, capacity: int, with_ids: bool):
    """Pieces of every document, with the checksum of their ids."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = column_tokenizer(ColumnTokenizer, path)
        for batch in batches:
            for part in W.slices(batch, "text"):
                ids, counts = encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), END).astype("<u4")
                counts = counts + 1
                number = -(-counts // capacity)
                row = np.repeat(np.arange(part.num_rows), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                short = counts - (number - 1) * capacity
                start = np.where(piece > 0, short[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, short[row])
                at = (np.cumsum(counts) - counts)[row] + start
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                           pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(W.lists(pa.array(ids.view(np.int32)), length))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return work


class BestFit:
    """Open sequences by free space; ``place`` returns a sequence number and offset."""

    def __init__(self, capacity: int, most_open: int, first_number: int = 0):
        self.capacity, self.most_open, self.number = capacity, most_open, first_number
        self.free, self.open = 0, 0
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        held = self.bins[space]
        number = held.pop()
        if not held:
            self.free &= ~(1 << space)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.number
            self.number += 1
        left = space - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - space


def _placed(capacity: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(capacity, OPEN, TaskContext.get().partitionId() << 40)
        for batch in batches:
            places = [fit.place(x) for x in batch.column("length").to_pylist()]
            numbers, offsets = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])
    return work


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` in its document,
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset`` there; ``with_ids`` adds the ids themselves.

    ``tokenizer`` is a tokenizers JSON file that every executor can read. Null and
    empty texts become the single token that ends a document. Other columns of
    ``docs`` are not read. The pieces go to the checkpoint folder before they are
    packed, so a lost task never tokenises again.
    """
    spark = docs.sparkSession
    W.small_batches(spark)
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    folder = work_dir(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, capacity, with_ids), kind).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    tasks = 1 + pieces.count() // PER_TASK
    return (pieces.repartition(tasks, "doc_id", "piece")
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
            .mapInArrow(_placed(capacity), kind + ", sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens lie in sequences of at most 2048."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
