"""Documents as token ids and back."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm import words as W
from civicflow.llm.bpe import vocabulary
from civicflow.llm.tokens import ColumnTokenizer, column_tokenizer


class SpeculatingTokenizer(ColumnTokenizer):
    """Encodes new chunks by greedy proposals that are verified (see ``bpe``)."""

    AT_ONCE = 32768

    def prepare(self) -> None:
        self.encode = self.vocabulary.encode


def _borders(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (the token ids of the whole text) and ``ids_sha256`` (lower-case
    hex, of the ids as little-endian unsigned 32-bit numbers) per document.

    ``tokenizer`` is a tokenizers JSON file of the byte-level BPE kind that every executor
    can read. The ids are those of the tokenizers library without added special tokens;
    where a text spells an added token, it becomes that token. Null and empty texts have
    no ids. Rows with a null or repeated doc_id are encoded like any other; other columns
    are not read.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = column_tokenizer(SpeculatingTokenizer, tokenizer)
        for batch in batches:
            for part in W.slices(batch, "text"):
                ids, counts = tokens(part.column("text"))
                raw, at = ids.astype("<u4").tobytes(), 4 * _borders(counts)
                digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at.tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), W.lists(pa.array(ids, pa.int32()), counts), pa.array(digests, pa.string())],
                    ["doc_id", "ids", "ids_sha256"])

    W.small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, ids array<int>, ids_sha256 string")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows with ``text``, what their ``ids`` spell, special tokens included.

    Null and empty ids give an empty text. Ids that hold only a part of a character give
    replacement characters there. A text column that is there already is replaced.
    """
    kept = encoded.drop("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer)
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy()
            raw = known.decode(flat).tobytes()
            at = _borders(known.lengths[flat])[_borders(ids.value_lengths().fill_null(0).to_numpy())]
            texts = [raw[a:b].decode(errors="replace") for a, b in zip(at.tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    W.small_batches(encoded.sparkSession)
    return kept.mapInArrow(work, T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())]))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text that they
    decode to."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), path), path)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                       F.sha2("text", 256).alias("decoded_sha256"))
