"""Delivered JSON array files, from a table of their contents or from a folder.

A file is accepted only when its whole content is exactly one valid JSON array; its
elements become one row each, in order. Files are cut into elements piece by piece, so a
file may be larger than a task's memory or than Spark's limit for one value; only a single
element has to fit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import json as J

#: Longest element in characters; Spark can parse no longer documents.
LONGEST = 1 << 27
#: Characters of elements passed on at once.
AT_ONCE = 1 << 22

ELEMENT_SCHEMA = "file_id long, file_name string, position int, text string, reason string"


class ArrayReader:
    """Cuts the text of one JSON array, fed piece by piece, into the texts of its elements.
    ``reason`` says why it is rejected, if it is."""

    _BLANK = re.compile("[ \t\n\r]*")

    def __init__(self):
        def refuse(name: str):
            raise ValueError(f"{name} is not JSON")
        # numbers stay text: only their form matters here
        self._scan = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=refuse).raw_decode
        self._held: list[str] = []
        self._size, self._wanted = 0, 0
        self._state, self.reason = "start", None

    def feed(self, piece: str, last: bool = False) -> Iterator[str]:
        if self.reason:
            return
        self._held.append(piece)
        self._size += len(piece)
        if self._size < self._wanted and not last:
            return
        text, at = "".join(self._held), 0
        while True:
            at = self._BLANK.match(text, at).end()
            sign = text[at:at + 1]
            if not sign:
                break
            if self._state == "start":
                if sign != "[":
                    self.reason = "not_array" if sign in '{"-0123456789tfn' else "invalid_json"
                    break
                self._state, at = "first", at + 1
            elif sign == "]" and self._state in ("first", "after"):
                self._state, at = "end", at + 1
            elif sign == "," and self._state == "after":
                self._state, at = "next", at + 1
            elif self._state in ("first", "next"):
                try:
                    end = self._scan(text, at)[1]
                except (ValueError, RecursionError):
                    # either wrong or not complete yet: try again with twice the text
                    if last or len(text) - at > LONGEST:
                        self.reason = "invalid_json"
                    self._wanted = 2 * (len(text) - at)
                    break
                if end == len(text) and text[end - 1].isdigit() and not last:
                    break  # the number may go on
                yield text[at:end]
                self._state, at, self._wanted = "after", end, 0
            else:
                self.reason = "invalid_json"
                break
        self._held, self._size = [text[at:]], len(text) - at
        if last and not self.reason and self._state != "end":
            self.reason = "invalid_json"


def _rows(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of ELEMENT_SCHEMA in batches of bounded size."""
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string()]
    names, held, size = ["file_id", "file_name", "position", "text", "reason"], [], 0
    for row in found:
        held.append(row)
        size += len(row[3] or "") + 64
        if size > AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)


def table_elements(files: DataFrame) -> DataFrame:
    """Elements of files given as rows of ``file_id``, ``file_name`` and ``content``: file_id,
    file_name, position, text; after them one row per file without a position, whose
    ``reason`` is null when its form is right."""
    def found(batches):
        for batch in batches:
            for file_id, name, content in zip(*(batch.column(c) for c in ("file_id", "file_name", "content"))):
                file, reader = (file_id.as_py(), name.as_py()), ArrayReader()
                for k, text in enumerate(reader.feed(content.as_py() or "", last=True)):
                    yield *file, k, text, None
                yield *file, None, None, reader.reason

    return files.select("file_id", "file_name", "content").mapInArrow(lambda batches: _rows(found(batches)), ELEMENT_SCHEMA)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``uri`` and ``length`` of every .json file in a folder. Contents
    are not read. Spark does not list files that are still empty."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
            .select("path", F.col("_metadata.file_path").alias("uri"), "length"))


def folder_elements(files: DataFrame) -> DataFrame:
    """Like ``table_elements`` for files of ``list_folder`` with a ``file_id``.

    Spark reads the files in pieces that end at ``}``, over all tasks. Each file's pieces are
    then read in order by one task, which holds an element at a time.
    """
    spark = files.sparkSession
    paths = [r.path for r in files.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], ELEMENT_SCHEMA)
    pieces = (spark.read.option("lineSep", "}").text(paths)
              .select(F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("piece"))
              .join(files, "uri").select("file_id", "path", "length", "block", "place", "piece"))
    pieces = pieces.repartition("file_id").sortWithinPartitions("file_id", "block", "place")

    def found(batches):
        file, reader, held, seen, k = None, None, b"", 0, 0

        def finish():
            # the reader drops a byte-order mark and a last }, neither of which a JSON array has
            whole = seen + len(held) == size
            yield from feed(held, True)
            yield *file, None, None, reader.reason or (None if whole else "invalid_json")

        def feed(data, last):
            nonlocal k
            try:
                text = data.decode()
            except UnicodeDecodeError:
                reader.reason = reader.reason or "invalid_json"
                return
            for element in reader.feed(text, last):
                yield *file, k, element, None
                k += 1

        for batch in batches:
            for file_id, path, length, piece in zip(*(batch.column(c).to_pylist() for c in ("file_id", "path", "length", "piece"))):
                if file is None or file[0] != file_id:
                    if file is not None:
                        yield from finish()
                    file, reader, held, seen, k = (file_id, path.rsplit("/", 1)[-1]), ArrayReader(), piece, 0, 0
                    size = length
                    continue
                seen += len(held) + 1
                yield from feed(held + b"}", False)
                held = piece
        if file is not None:
            yield from finish()

    return pieces.select("file_id", "path", "length", "piece").mapInArrow(lambda batches: _rows(found(batches)), ELEMENT_SCHEMA)


def judged(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(elements of accepted files, rejected files) from written rows of ``table_elements``
    or ``folder_elements``.

    The elements have file_id, position, text and ``element``, their variant. A file is
    rejected with a reason: 'invalid_json', also when an object repeats a field name, or
    'not_array'.
    """
    parsed = elements.withColumn("element", J.parse_any(F.col("text")))
    wrong = F.when(F.col("position").isNotNull() & F.col("element").isNull(), F.lit("invalid_json")).otherwise(F.col("reason"))
    rejected = (parsed.withColumn("reason", wrong).where(F.col("reason").isNotNull())
                .groupBy("file_id", "file_name").agg(F.min("reason").alias("reason")))
    accepted = (parsed.where(F.col("position").isNotNull()).join(rejected.select("file_id"), "file_id", "left_anti")
                .select("file_id", "position", "text", "element"))
    return accepted, rejected


def rejected_files(files: DataFrame) -> DataFrame:
    """Files whose content is not one JSON array: file_id, file_name, reason."""
    return judged(table_elements(files))[1]


def read_json_documents(files: DataFrame) -> DataFrame:
    """Elements of accepted files as the JSON text they were sent in: file_id, position,
    element.

    ``[]`` gives no rows; repeated files and elements each give their own rows.
    Use ``rejected_files`` to list the files that were turned away.
    """
    return judged(table_elements(files))[0].select("file_id", "position", F.col("text").alias("element"))
