"""Groups of documents that share most of their five-word shingles.

A document's set holds its distinct runs of five words, A-Z in lower case; with
fewer words, the whole sequence; without words it is empty and links with nothing.
Two documents are linked when their sets have a Jaccard similarity of at least
``similarity``, confirmed on the full sets.

* SuperMinHash signatures: every element visits the slots in an order of its own
  and offers values that grow with each visit, so the slots of a document depend
  on one another and vary less than independent ones. Once every slot holds a
  value below the current visit's, later visits cannot change it and stop.
* Banding: documents that agree on all slots of a band share a bucket. Equal word
  sequences are folded into their smallest id first.
* Verification: a document is first compared with the smallest id that it shares a
  bucket with, one pair per document. Members that their bucket still holds in
  different groups are compared with three of them, its hubs, so the pairs grow with
  its size and not with its square. Those still apart afterwards meet in blocks: first
  their signatures, then the full sets of those that may be similar to another group.
  A block returns only links that join groups, never the pairs that it compared.
* The groups are the connected components of the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W
from civicflow.operators.components import connected_components
from civicflow.session import work_dir

SHINGLE = 5
#: 24 bands of 4 slots: documents of similarity 0.75 miss each other in all of
#: them with a probability of 0.0001.
BANDS, ROWS = 24, 4
SLOTS = BANDS * ROWS
#: Documents and shingles, on average, in a part of a bucket that still holds several groups.
MEMBERS, VOLUME = 4096, 1 << 21


def shingles(column: pa.Array, hasher: W.Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles and their rows; word hashes and the rows' first words."""
    data, offsets = W.buffers(column)
    begins, ends, first = W.word_spans(data, offsets)
    words = hasher.ranges(data, begins, ends)
    count = np.diff(first)
    start = np.arange(len(words))
    stop = np.repeat(first[1:], count)
    short = np.repeat(count < SHINGLE, count)
    whole = short & (start == np.repeat(first[:-1], count))
    start = start[whole | (start + SHINGLE <= stop)]
    end = np.minimum(start + SHINGLE, stop[start])
    row = np.searchsorted(first, start, side="right") - 1
    return hasher.ranges(words, start, end), row, words, first


def distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.uint64]:
    """Sorted distinct keys that hold the row in their upper bits, and the shift."""
    bits = max(1, rows.bit_length())
    shift = np.uint64(64 - bits)
    keys = np.sort(row.astype(np.uint64) << shift | hashes >> np.uint64(bits))
    return (keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys), shift


def superminhash(hashes: np.ndarray, row: np.ndarray, rows: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures (rows x slots) of sets given as element hashes with their rows."""
    out = np.full(rows * slots, np.iinfo(np.uint64).max, np.uint64)
    orders = None
    for visit in range(slots):
        if not len(hashes):
            break
        draw = W.mix(hashes + np.uint64(0x9E3779B97F4A7C15 * (visit + 1) % 2**64))
        pick = visit + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - visit) >> np.uint64(32)).astype(np.int64)
        if orders is None:
            slot = pick
        else:
            each = np.arange(len(hashes))
            slot = orders[each, pick].astype(np.int64)
            orders[each, pick] = orders[:, visit]
        np.minimum.at(out, row * slots + slot, np.uint64(visit << 32) | draw >> np.uint64(32))
        open_rows = (out.reshape(rows, slots) >> np.uint64(32)).max(axis=1) > visit
        more = open_rows[row]
        hashes, row = hashes[more], row[more]
        if orders is None:
            orders = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(hashes), 1))
            orders[np.arange(len(hashes)), pick[more]] = 0
        else:
            orders = orders[more]
    return out.reshape(rows, slots)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, second = W.Hasher(1, lower=True), W.Hasher(2, lower=True)
    weights = W.mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in W.slices(batch, "text"):
            n = part.num_rows
            hashes, row, words, first = shingles(part.column("text"), hasher)
            keys, shift = distinct(hashes, row, n)
            slots = superminhash(hashes, row, n)
            bands = W.mix((slots * weights).reshape(n, BANDS, ROWS).sum(axis=2, dtype=np.uint64)
                          + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.bincount((keys >> shift).astype(np.int64), minlength=n)),
                 pa.array(W.signed(hasher.ranges(words, first[:-1], first[1:]))),
                 pa.array(W.signed(second.ranges(words, first[:-1], first[1:]))),
                 W.lists(pa.array(W.signed(bands.ravel())), np.full(n, BANDS)),
                 pa.array([x.tobytes() for x in slots.astype(np.uint8)], pa.binary())],
                ["doc_id", "n_shingles", "one", "two", "bands", "brief"])


def _confirmed(similarity: float):
    """Pairs of texts whose full shingle sets are similar enough."""
    share = round(100 * similarity)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.Hasher(1, lower=True)
        for batch in batches:
            for part in W.slices(batch, "text_a", W.BLOCK // 2):
                n = part.num_rows
                sides = []
                for name in ("text_a", "text_b"):
                    hashes, row, _, _ = shingles(part.column(name), hasher)
                    keys, shift = distinct(hashes, row, n)
                    sides.append(keys)
                both = np.sort(np.concatenate(sides))
                count = lambda keys: np.bincount((keys >> shift).astype(np.int64), minlength=n)
                common = count(both[1:][both[1:] == both[:-1]])
                union = count(both) - common
                keep = pa.array((100 * common >= share * union) & (common > 0))
                yield part.select(["a", "b"]).filter(keep)
    return work


def _suspects(similarity: float):
    """Members of a block that agree with one of another group on about enough slots
    (four standard deviations below the similarity sought)."""
    least = similarity - 4 * (similarity * (1 - similarity) / SLOTS) ** 0.5

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.whole_groups(batches, "block"):
            block, group, side = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("block", "component", "side"))
            brief = np.frombuffer(b"".join(batch.column("brief").to_pylist()), np.uint8).reshape(-1, SLOTS)
            stop = np.searchsorted(block, block, side="right")
            found = np.zeros(len(block), bool)
            for i in range(len(block)):
                j = np.arange(i + 1, stop[i])
                j = j[(group[j] != group[i]) & ((side[j] != side[i]) | (side[i] == 0)) & ~(found[j] & found[i])]
                j = j[(brief[j] == brief[i]).mean(axis=1) >= least]
                found[j] = True
                found[i] |= len(j) > 0
            yield batch.select(["block", "side", "doc_id", "component"]).filter(pa.array(found))
    return work


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingles of every text, as hashes."""
    hasher = W.Hasher(1, lower=True)
    for batch in batches:
        for part in W.slices(batch, "text"):
            hashes, row, _, _ = shingles(part.column("text"), hasher)
            parts = [np.unique(x).tobytes() for x in np.split(hashes, np.searchsorted(row, np.arange(1, part.num_rows)))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(parts, pa.binary())], ["doc_id", "held"])


def _joining(similarity: float):
    """Links between groups that meet in a block, one for a document and another group."""
    share = round(100 * similarity)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.whole_groups(batches, "block"):
            block, group, side, ids = (batch.column(x).to_numpy(zero_copy_only=False)
                                       for x in ("block", "component", "side", "doc_id"))
            borders = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
            for low, high in zip(borders.tolist(), borders[1:].tolist()):
                held = [np.frombuffer(x, np.uint64) for x in batch.column("held")[low:high].to_pylist()]
                sizes = np.array([len(x) for x in held])
                _, code = np.unique(np.concatenate(held), return_inverse=True)
                starts = np.cumsum(sizes) - sizes
                names, mine, place = ids[low:high], group[low:high], side[low:high]
                known, count = np.unique(mine, return_counts=True)
                have = np.zeros(len(code), bool)
                # every link between groups has an end outside the largest one
                for i in np.flatnonzero(mine != known[count.argmax()]).tolist():
                    own = code[starts[i]:starts[i] + sizes[i]]
                    have[own] = True
                    common = np.add.reduceat(have[code], starts, dtype=np.int64)
                    have[own] = False
                    links = np.flatnonzero((100 * common >= share * (sizes + sizes[i] - common)) & (mine != mine[i])
                                           & ((place != place[i]) | (place[i] == 0)))
                    links = links[np.unique(mine[links], return_index=True)[1]]
                    if len(links):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(names[links], names[i])), pa.array(np.maximum(names[links], names[i]))], ["a", "b"])
    return work


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest doc_id
    reachable over links, itself included) and ``kept`` (doc_id = component_id) per
    document. Null texts count as empty. Only doc_id and text are read; doc_id must
    be unique and not null. Intermediate tables go to the checkpoint folder.
    """
    spark = docs.sparkSession
    W.small_batches(spark)
    folder = work_dir(spark, "near-duplicates")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", "text")
    sketch = saved(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, one long, two long, bands array<long>, brief binary"), "sketches")
    some = sketch.where("n_shingles > 0")
    same = some.groupBy("one", "two").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = saved(some.select("doc_id", "one", "two").join(same, ["one", "two"])
                   .where("doc_id != first_id").select("doc_id", "first_id"), "copies")

    members = some.join(copies, "doc_id", "left_anti").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"),
                                          F.sum("n_shingles").alias("volume"))
    members = saved(members.join(buckets.where("n > 1"), "band"), "buckets")
    involved = saved(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        a, b = (involved.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return saved(pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
                     .mapInArrow(_confirmed(similarity), "a long, b long"), name)

    def apart(groups: DataFrame) -> DataFrame:
        """Members of the buckets that hold several groups, with their group and hubs."""
        labelled = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")))
        own = F.struct("doc_id", "component")
        order = lambda k: F.min_by(own, F.xxhash64("doc_id", F.lit(k)))
        hubs = (labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.array(F.min(own), order(1), order(2)).alias("hubs"))
                .where("low != high").select("band", "hubs"))
        return labelled.join(hubs, "band")

    nearest = saved(members.groupBy("doc_id").agg(F.min("least").alias("a")).where("doc_id != a")
                    .select("a", F.col("doc_id").alias("b")), "nearest")
    links = verified(nearest, "nearest-links")
    groups = saved(connected_components(links), "nearest-groups")

    pairs = saved(apart(groups).select("doc_id", "component", F.explode("hubs").alias("hub")).where("component != hub.component")
                  .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
                  .join(nearest, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(verified(pairs, "links"))
    groups = saved(connected_components(links), "groups")

    # buckets of two members have been compared in full; large ones are cut into parts, of
    # which any two meet in a block (sides 1 and 2), and each meets itself (side 0)
    parts = F.ceil(F.greatest(F.col("n") / MEMBERS, F.col("volume") / VOLUME)).cast("int")
    blocks = (apart(groups).where("n > 2").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                      F.expr("case when part = other then 0 when part < other then 1 else 2 end").alias("side"),
                      "doc_id", "component"))
    in_blocks = lambda frame: frame.repartition("block").sortWithinPartitions("block", "doc_id")
    suspects = saved(in_blocks(blocks.join(sketch.select("doc_id", "brief"), "doc_id")).mapInArrow(
        _suspects(similarity), "block long, side int, doc_id long, component long"), "suspects")
    sets = involved.join(suspects.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, held binary")
    more = saved(in_blocks(suspects.join(sets, "doc_id")).mapInArrow(_joining(similarity), "a long, b long"), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    return (sketch.select("doc_id", "n_shingles").join(copies, "doc_id", "left")
            .withColumn("node", F.coalesce("first_id", "doc_id")).join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
