"""Incoming documents: validity, store keys, duplicates and shape profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import json as J


def with_document(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``doc``, the parsed variant of a body that is a JSON object (else null)."""
    return df.withColumn("doc", J.once(J.parse_object(F.col(body))))


def object_documents(intake: DataFrame, body: str = "body") -> DataFrame:
    """Rows whose body is a valid JSON object, with the parsed ``doc`` variant.
    Every keying or loading job works on exactly these rows."""
    return with_document(intake, body).where(F.col("doc").isNotNull())


def quarantine_documents(intake: DataFrame) -> DataFrame:
    """Rows whose body is not a valid JSON object: seq, reason, body.

    reason is 'invalid_json' for text that does not parse, including objects that
    repeat a field name at any level, and 'not_object' for other JSON values.
    """
    return (intake.withColumn("reason", J.body_reason(F.col("body")))
            .where(F.col("reason").isNotNull())
            .select("seq", "reason", "body"))


_KEY_ALIASES = (("_id", "_id"), ("ev", "event.id"), ("rq", "request_id"))


def with_document_key(docs: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``doc_key`` to rows that carry the parsed ``doc``.

    The key is a truthy ``_id``; else ``event.id`` when ``event`` is an object
    holding ``id``; else ``request_id`` when present; else the content hash of
    the body. Values become text as Python's ``str`` would render them (a JSON
    null becomes "None"). The candidates are extracted in their own projection
    so each is computed once per row.
    """
    doc = F.col("doc")
    parts = docs.withColumns({f"_k_{n}": J.get_variant(doc, a) for n, a in _KEY_ALIASES})
    parts = parts.withColumns({f"_k_{n}_s": F.try_variant_get(F.col(f"_k_{n}"), "$", "string")
                               for n, _ in _KEY_ALIASES})
    parts = parts.withColumns({f"_k_{n}_t": F.schema_of_variant(F.col(f"_k_{n}")) for n, _ in _KEY_ALIASES})
    parts = parts.withColumns({f"_k_{n}_k": J.kind_of(F.col(f"_k_{n}"), F.col(f"_k_{n}_t")) for n, _ in _KEY_ALIASES})

    def text(n):
        return J.python_text_of(F.col(f"_k_{n}"), F.col(f"_k_{n}_k"), F.col(f"_k_{n}_s"))

    parts = parts.withColumn("_k_truthy", J.truthy_of(F.col("_k__id"), F.col("_k__id_k"), F.col("_k__id_s")))
    needs_hash = ~F.col("_k_truthy") & F.col("_k_ev").isNull() & F.col("_k_rq").isNull()
    parts = parts.withColumn("_k_hash", J.python_json_md5(F.when(needs_hash, F.col(body))))
    key = (F.when(F.col("_k_truthy"), text("_id"))
           .when(F.col("_k_ev").isNotNull(), text("ev"))
           .when(F.col("_k_rq").isNotNull(), text("rq"))
           .otherwise(F.col("_k_hash")))
    helper = [c for c in parts.columns if c.startswith("_k_")]
    return parts.withColumn("doc_key", J.once(key)).drop(*helper)


def assign_document_ids(intake: DataFrame) -> DataFrame:
    """seq and store key of every object body."""
    return with_document_key(object_documents(intake)).select("seq", "doc_key")


def duplicate_documents(intake: DataFrame) -> DataFrame:
    """Groups of object bodies that are equal as JSON values and sent at least twice:
    first_seq, last_seq, copies, doc_key.

    Bodies are grouped on a SHA-256 of their canonical JSON, aggregated partially
    before the shuffle, so a body re-sent millions of times costs one row per
    task. Keys are computed once per group.
    """
    docs = object_documents(intake).withColumn("fp", F.sha2(J.canonical(F.col("doc")), 256))
    groups = (docs.groupBy("fp")
              .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                   F.count(F.lit(1)).alias("copies"), F.min_by("body", "seq").alias("body"))
              .where(F.col("copies") >= 2))
    return (with_document_key(with_document(groups))
            .select("first_seq", "last_seq", "copies", "doc_key"))


def document_shape_profile(intake: DataFrame) -> DataFrame:
    """Documents per set of top-level field names: fields (sorted), documents, first_seq."""
    docs = object_documents(intake).withColumn(
        "fields", F.array_sort(F.map_keys(J.fields(F.col("doc")))))
    return (docs.groupBy("fields")
            .agg(F.count(F.lit(1)).alias("documents"), F.min("seq").alias("first_seq")))


def field_type_profile(store: DataFrame) -> DataFrame:
    """Every field path of the stored documents with the JSON kinds it holds:
    path, json_kind, documents.

    Objects are entered level by level (arrays are not), so the depth follows the
    data. Each level is derived from the object values of the one above and the
    loop ends when a level has no objects left.
    """
    docs = object_documents(store)
    level = docs.select(F.explode(J.fields(F.col("doc"))).alias("path", "value"))
    levels = []
    while True:
        level = level.withColumn("json_kind", J.kind(F.col("value"))).persist()
        levels.append(level.select("path", "json_kind"))
        nested = (level.where(F.col("json_kind") == "object")
                  .select(F.col("path").alias("parent"),
                          F.explode(J.fields(F.col("value"))).alias("name", "value"))
                  .select(F.concat_ws(".", "parent", "name").alias("path"), "value"))
        if nested.isEmpty():
            break
        level = nested
    paths = levels[0]
    for more in levels[1:]:
        paths = paths.unionByName(more)
    return paths.groupBy("path", "json_kind").agg(F.count(F.lit(1)).alias("documents"))
