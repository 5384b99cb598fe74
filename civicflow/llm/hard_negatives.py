"""Hard negatives: rows of another label that are nearly as close to an anchor as its
positives, by exact inner product of vectors rounded to integers.

Anchors are clustered by direction. For every cluster, the candidates of a block are
sorted once by the highest score that any member could reach with them: a member lies
within the cluster's angle of its centre, so its angle to a candidate is at least the
centre's angle less that one. All members walk this one list and stop where the bound
falls below what they still need.

Anchors are taken in groups of bounded size, which go to all tasks; the candidates stay
where they are. Only the best few of every task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import work_dir

#: Anchors in a group, on average; anchors in a cluster, on average.
GROUP, MEMBERS = 10_000, 32
#: Candidates in a sorted list, and those scored at once.
BLOCK, STEP = 16_384, 1_024
#: Scores are exact below this squared length.
EXACT = 2.0**53
NOTHING = -(1 << 62)


def _matrix(column: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """Vectors rounded to integers; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    if len(out) and (out * out).sum(axis=1).max() >= EXACT:
        raise ValueError("components are too large for exact scores")
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norm > 0, norm, 1)


class Clusters:
    """A group of anchors by direction: members, centre and widest angle of each cluster."""

    def __init__(self, vectors: np.ndarray, rounds: int = 5):
        unit = _unit(vectors)
        centres = unit[np.random.default_rng(0).permutation(len(unit))[:-(-len(unit) // MEMBERS)]]
        for _ in range(rounds):
            nearest = (unit @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit)
            centres = _unit(sums)
        self.norms = np.linalg.norm(vectors, axis=1)
        self.all = []
        for k, centre in enumerate(centres):
            members = np.flatnonzero(nearest == k)
            if len(members):
                self.all.append((members, centre, np.arccos(np.clip(unit[members] @ centre, -1, 1)).max()))


class Best:
    """The best few candidates for each anchor and slot: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, slots: int, few: int):
        self.scores = np.full((anchors, slots, few), NOTHING)
        self.ids = np.zeros((anchors, slots, few), np.int64)

    def offer(self, who: np.ndarray, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` (anchors x candidates, NOTHING where they don't fit) of candidates whose
        ids ascend."""
        some = scores.max(axis=1) >= np.maximum(self.scores[who, slot, -1], NOTHING + 1)
        who, scores = who[some], scores[some]
        if not len(who):
            return
        few = min(self.scores.shape[2], len(ids))
        key = np.where(scores > NOTHING, scores * len(ids) - np.arange(len(ids)), NOTHING)
        top = np.argpartition(key, len(ids) - few, axis=1)[:, len(ids) - few:]
        both = np.concatenate([self.scores[who, slot], np.take_along_axis(scores, top, 1)], axis=1)
        names = np.concatenate([self.ids[who, slot], ids[top]], axis=1)
        order = np.lexsort((names, -both), axis=1)[:, :self.scores.shape[2]]
        self.scores[who, slot] = np.take_along_axis(both, order, 1)
        self.ids[who, slot] = np.take_along_axis(names, order, 1)


def _search(anchors: dict, low: np.ndarray, high: np.ndarray, same: bool, few: int, scale: int):
    """The best ``few`` candidates of every task for each anchor and slot, with a score
    from ``low`` to ``high`` (anchors x slots), of the anchor's label or of others."""
    vectors, ids, labels = anchors["vectors"], anchors["ids"], anchors["labels"]
    clusters = anchors["clusters"]

    def walk(best: Best, block: pa.Table) -> None:
        block = block.sort_by("vec_id").combine_chunks()
        given = _matrix(block.column("embedding").combine_chunks(), scale, vectors.shape[1])
        mine = np.pad(vectors, ((0, 0), (0, given.shape[1] - vectors.shape[1])))
        names, kinds = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
        norms = np.linalg.norm(given, axis=1)
        directions = given / np.where(norms > 0, norms, 1)[:, None]
        for members, centre, width in clusters.all:
            angle = np.arccos(np.clip(directions[:, :len(centre)] @ centre, -1, 1))
            # a little higher, for rounding
            bound = norms * np.minimum(1, np.cos(np.maximum(0, angle - width)) + 1e-7)
            order = np.argsort(-bound)
            for at in range(0, len(order), STEP):
                needed = np.maximum(low[members], best.scores[members, :, -1]).min(axis=1)
                members = members[clusters.norms[members] * bound[order[at]] + 1e-6 >= needed]
                if not len(members):
                    break
                some = np.sort(order[at:at + STEP])
                scores = np.rint(mine[members] @ given[some].T).astype(np.int64)
                fits = (labels[members][:, None] == kinds[some]) == same
                fits &= ids[members][:, None] != names[some]
                for slot in range(low.shape[1]):
                    inside = fits & (scores >= low[members, slot, None]) & (scores <= high[members, slot, None])
                    best.offer(members, slot, np.where(inside, scores, NOTHING), names[some])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, rows = Best(len(ids), low.shape[1], few), [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK:
                walk(best, pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            walk(best, pa.Table.from_batches(held))
        anchor, slot, place = np.nonzero(best.scores > NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(slot), pa.array(best.scores[anchor, slot, place]), pa.array(best.ids[anchor, slot, place])],
            ["anchor", "slot", "score", "vec_id"])
    return work


def _merged(found: DataFrame, few: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= few)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.

    ``vectors`` and ``anchors``, some of the same rows, hold ``vec_id``, ``label`` and
    ``embedding``; other columns are not read. Each component x becomes floor(scale x), and
    a score is the inner product of two such vectors. An anchor's positives are the
    ``positives`` rows of its label with the highest scores, itself left out. For each, the
    negatives are the ``negatives`` rows of other labels with the highest scores from
    ``low`` to ``high`` per cent of the positive's. Smaller ids win ties. Fewer rows come
    back where fewer exist, none for empty tables.

    Rows with a null label or vector, or a null or non-finite component, take no part.
    Shorter vectors are filled up with zeros. A repeated row counts each time as a
    candidate and once as an anchor. Vectors too long for exact scores raise an error.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "hard-negatives")
    sound = ("vec_id is not null and label is not null and embedding is not null and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.where(sound).select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    asked = (anchors.where(sound).select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
             .dropDuplicates(["vec_id"]))
    groups, written = 1 + asked.count() // GROUP, []
    found = "anchor long, slot long, score long, vec_id long"
    for k in range(groups):
        table = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == k).toArrow().sort_by("vec_id").combine_chunks()
        if not table.num_rows:
            continue
        ids = table.column("vec_id").to_numpy()
        group = {"vectors": _matrix(table.column("embedding").combine_chunks(), scale), "ids": ids,
                 "labels": table.column("label").to_numpy()}
        group["clusters"] = Clusters(group["vectors"])
        everything = np.full((len(ids), 1), 1 << 61)
        near = _merged(rows.mapInArrow(_search(group, -everything, everything, True, positives, scale), found), positives).toArrow()

        score, names = np.zeros((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        least, most = np.full_like(score, 1 << 61), np.full_like(score, NOTHING)
        at = near.column("anchor").to_numpy(), near.column("rank").to_numpy() - 1
        score[at], names[at] = near.column("score").to_numpy(), near.column("vec_id").to_numpy()
        least[at], most[at] = -(-low * score[at] // 100), high * score[at] // 100
        least[least > most] = 1 << 61
        known = pa.table({"anchor": np.repeat(np.arange(len(ids)), positives), "slot": np.tile(np.arange(positives), len(ids)),
                          "anchor_id": np.repeat(ids, positives), "positive_id": names.ravel(), "positive_score": score.ravel()})
        far = _merged(rows.mapInArrow(_search(group, least, most, False, negatives, scale), found), negatives)
        (far.join(spark.createDataFrame(known), ["anchor", "slot"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{folder}/{k}"))
        written.append(f"{folder}/{k}")
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(kind).parquet(*written) if written else spark.createDataFrame([], kind)
