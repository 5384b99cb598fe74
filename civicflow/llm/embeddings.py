"""Groups of embeddings with nearly the same direction.

Unit vectors at a cosine of ``COSINE`` or more are at most ``REACH`` apart, and so are,
up to a normal spread of that size, their positions on random lines:

* Every vector is placed on ``LINES`` lines. On each, a query-centred window holds the
  vectors near it; pairs that share enough windows are candidates. The least number is
  set from the binomial distribution so that a pair just within reach passes with
  probability ``RECALL``.
* Only vectors in one cell are counted against each other. A cell is a stretch on each
  of ``DEPTH`` further lines; ``TABLES`` sets of such lines make up for pairs that a
  cell's border parts. Large cells are split into parts that meet in pairs, so no task
  holds more than two parts.
* Candidates are verified by their cosine in double precision. A pair counts in the
  first table that unites it, so links are summed without listing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W
from civicflow.operators.components import connected_components
from civicflow.session import cut_lineage

COSINE = 0.93
RECALL = 0.9999
#: Lines whose windows are counted, and half a window in units of the reach.
LINES, WINDOW = 64, 1.5
#: Together these unite a pair just within reach with a probability of 0.998.
TABLES, DEPTH, STRETCH = 14, 8, 2.5
#: Vectors of one cell that a task compares among themselves.
PART = 2000


def least_collisions(share: float, lines: int, recall: float) -> int:
    """The largest count that a pair sharing each window with probability ``share``
    reaches with probability ``recall``."""
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * share ** count * (1 - share) ** (lines - count)
        if below > 1 - recall:
            return count
    return lines


def _lines(dimension: int, number: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, number))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of every vector in every table; vectors without a direction go."""
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
        for dimension in np.unique(sizes[sizes > 0]):
            part = batch.filter(pa.array(sizes == dimension))
            x = _matrix(part.column("embedding"), dimension)
            with np.errstate(invalid="ignore", over="ignore"):
                norm = np.linalg.norm(x / np.maximum(np.abs(x).max(axis=1), 1e-300)[:, None], axis=1)
            good = np.isfinite(norm) & (norm > 0)
            part, x = part.filter(pa.array(good)), _unit(x[good])
            at = np.floor((x @ _lines(dimension, TABLES * DEPTH, 1)) / STRETCH
                          + np.random.default_rng(2).random(TABLES * DEPTH)).astype(np.int64).astype(np.uint64)
            weights = W.mix(np.arange(1, DEPTH + 1, dtype=np.uint64))
            label = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64).astype(np.uint64)
            cells = W.mix((at.reshape(-1, TABLES, DEPTH) * weights).sum(axis=2, dtype=np.uint64)
                          ^ W.mix(np.arange(TABLES, dtype=np.uint64) + np.uint64(1000 * dimension))
                          ^ W.mix(label + np.uint64(77))[:, None])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, W.lists(pa.array(W.signed(cells.ravel())), np.full(len(x), TABLES))],
                [*part.schema.names, "cells"])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(cosine: float):
    reach = math.sqrt(2 - 2 * cosine)
    least = least_collisions(math.erf(WINDOW / math.sqrt(2)), LINES, RECALL)

    def pairs(key, x, places, part, split, cells, table):
        """Verified pairs of rows in one cell, for each distance between rows."""
        stop = np.searchsorted(key, key, side="right")
        for step in range(1, int((stop - np.arange(len(key))).max())):
            for low in range(0, len(key) - step, 50_000):
                i = np.arange(low, min(low + 50_000, len(key) - step))
                i = i[(i + step < stop[i])]
                i = i[~split[i] | (part[i] != part[i + step])]
                j = i + step
                near = (np.abs(places[i] - places[j]) <= WINDOW * reach).sum(axis=1) >= least
                i, j = i[near], j[near]
                close = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
                i, j = i[close], j[close]
                first = (cells[i] == cells[j]).argmax(axis=1) == table[i]
                yield i[first], j[first]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.whole_groups(batches, "key"):
            get = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for dimension in np.unique(sizes):
                own = np.flatnonzero(sizes == dimension)
                x = _unit(_matrix(batch.column("embedding").take(pa.array(own)), dimension))
                places = (x @ _lines(dimension, LINES, 3)).astype(np.float32)
                cells = batch.column("cells").take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(-1, TABLES)
                ids, copies = get("vec_id")[own], get("copies")[own]
                links, found = np.zeros(len(own), np.int64), []
                for i, j in pairs(get("key")[own], x, places, get("part")[own], get("split")[own], cells, get("table")[own]):
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    found.append((i, j))
                if not found:
                    continue
                i, j = (np.concatenate(side) for side in zip(*found))
                # each row's smallest id within reach stands for the links of its cell
                order = np.argsort(ids, kind="stable")
                rank = np.empty(len(ids), np.int64)
                rank[order] = np.arange(len(ids))
                low, before = np.arange(len(ids)), None
                while before is None or (low != before).any():
                    before = low.copy()
                    np.minimum.at(low, rank[i], before[rank[j]])
                    np.minimum.at(low, rank[j], before[rank[i]])
                    low = low[low]
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some]), pa.array(ids[order[low[rank[some]]]])],
                    ["vec_id", "links", "other"])
    return work


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable, itself included) and ``kept``
    (vec_id = component_id). Vectors are linked when their ``label`` is equal and not
    null and their cosine at least ``cosine``; null, empty and zero vectors and those
    with null or non-finite components link with nothing. vec_id must be unique and
    not null; other columns are not read.
    """
    spark = vectors.sparkSession
    W.small_batches(spark, 10_000)
    usable = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).where(
        "label is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    placed = cut_lineage(same.withColumnRenamed("first_id", "vec_id").mapInArrow(
        _cells, "label long, embedding array<float>, vec_id long, copies long, cells array<long>"))
    spread = placed.select("*", F.posexplode("cells").alias("table", "cell"))
    large = (placed.select(F.explode("cells").alias("cell")).groupBy("cell").count()
             .select("cell", F.ceil(F.col("count") / PART).alias("parts")).where("parts > 1"))
    # part p of a cell meets every part q in the group (min(p, q), max(p, q))
    parted = (spread.join(large, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("key", F.xxhash64("cell", F.least("part", "with"), F.greatest("part", "with")))
              .withColumn("split", F.col("part") != F.col("with")))
    # within a group of two parts, all rows carry split or, in (p, p), none does
    links = cut_lineage(parted.select("key", "vec_id", "copies", "embedding", "cells", "table", "part", "split")
                        .repartition("key").sortWithinPartitions("key", "vec_id")
                        .mapInArrow(_linked(cosine), "vec_id long, links long, other long"))
    groups = connected_components(links, "vec_id", "other")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    firsts = (placed.select("vec_id", "label", "embedding", "copies").join(counts, "vec_id", "left")
              .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select(F.col("vec_id").alias("first_id"), "label", "embedding",
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    known = usable.join(firsts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(known, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding among those of its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
