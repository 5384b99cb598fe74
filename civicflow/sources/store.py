"""The document store kept from load to load, as buckets of documents by key.

Every load writes a version folder: the buckets that hold its keys, anew, and an index of
where each bucket lies now. Buckets without changes stay where they are. A version counts
once it is recorded in the log, so it is visible whole or not at all, and so is all else
that the load wrote into its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import upsert as U
from civicflow.session import read_if_written
from civicflow.sources import zones as Z

DOCUMENTS = "doc_id string, body string"


class DocumentStore:
    """A store under ``root``; ``buckets`` is fixed when it is created, and should leave a
    bucket at most a few hundred MB."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root, buckets

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _index(self) -> dict[int, str]:
        path = Z.current_version(self.spark, self.root)
        return {r.bucket: r.path for r in self.spark.read.parquet(f"{path}/index").collect()} if path else {}

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(DOCUMENTS).parquet(*paths) if paths else self.spark.createDataFrame([], DOCUMENTS)

    def documents(self) -> DataFrame:
        """All documents of the current version: doc_id, body."""
        return self._read([*self._index().values()])

    def _record(self, version: str, documents: DataFrame, index: dict[int, str]) -> None:
        folder = f"{version}/documents"
        (documents.select("doc_id", "body", self._bucket("doc_id").alias("bucket"))
         .repartition("bucket").write.partitionBy("bucket").parquet(folder))
        written = [r.bucket for r in self.spark.read.schema(f"{DOCUMENTS}, bucket int").parquet(folder)
                   .select("bucket").distinct().collect()]
        index = index | {k: f"{folder}/bucket={k}" for k in written}
        self.spark.createDataFrame([*index.items()], "bucket int, path string").coalesce(1).write.parquet(f"{version}/index")
        Z.record_version(self.spark, self.root, version)

    def create(self, documents: DataFrame) -> None:
        """Replaces the whole store."""
        self._record(Z.new_version_path(self.root), documents, {})

    def merge(self, ops: DataFrame, version: str) -> None:
        """Applies written operations (see ``operators.upsert``) and records ``version``, a
        folder from ``zones.new_version_path`` to which the caller may have written more."""
        index = self._index()
        hit = [r.bucket for r in ops.select(self._bucket("key").alias("bucket")).distinct().collect()]
        held = self._read([index[k] for k in hit if k in index])
        self._record(version, U.upsert(held, ops), index)

    def written_by_loads(self, name: str, schema: str) -> DataFrame:
        """What all recorded versions hold under ``name``."""
        found = [f"{v}/{name}" for v in Z.versions(self.spark, self.root)
                 if read_if_written(self.spark, f"{v}/{name}") is not None]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)
