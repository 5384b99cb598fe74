"""Toxicity by nearest labelled examples.

Documents are TF-IDF vectors over all terms that tell toxic from clean examples; a
term weighs more the better it tells them apart, so the many rare ones that do so by
chance hardly blur the others. A term used ``OFTEN`` times or more counts as a second
term too. A document's score is a vote of its nearest examples by exact cosine, closer ones
counting more, on top of the toxic share among examples without any such term, so
scores read as probabilities. The neighbours are returned as evidence.

Every text is compared with all examples: over the ``COMMON`` most frequent terms, which
make up most of the work, by a matrix product, over the others by postings.

Only the examples are sampled (``EXAMPLES`` at most, about); document frequencies
cover all documents and every text is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W

EXAMPLES = 30_000
#: The least chi-squared statistic of a telling term.
CHI2 = 15.0
#: Bytes of a word that stand for its inflected and compound forms.
STEM = 6
OFTEN = 3
NEIGHBOURS = 15
#: Terms whose weights are held as a matrix, and texts multiplied with it at once.
COMMON, BLOCK = 256, 64
#: Weight of the prior in the vote, in neighbours of cosine 1.
PRIOR = 0.5


def _terms(column: pa.Array, hasher: W.Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of letters and digits, A-Z in lower case, and of the stems of
    longer ones; and their rows."""
    data, offsets = W.buffers(column)
    begins, ends, first = W.word_spans(data, offsets, W.LETTERS)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    long = ends - begins > STEM
    return (np.concatenate([hasher.ranges(data, begins, ends), hasher.ranges(data, begins[long], begins[long] + STEM)]),
            np.concatenate([row, row[long]]))


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term, the number of toxic and of all examples that hold it, and of those
    that hold it often."""
    hasher = W.Hasher(1, lower=True)
    for batch in batches:
        found, toxic = [], batch.column("toxic").to_numpy(zero_copy_only=False)
        done = 0
        for part in W.slices(batch, "text"):
            terms, row = _terms(part.column("text"), hasher)
            order = np.lexsort((row, terms))
            terms, row = terms[order], row[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(new)
            often = np.diff(np.append(at, len(terms))) >= OFTEN
            found.append((terms[at], toxic[row[at] + done], often))
            done += part.num_rows
        if not found:
            continue
        terms, labels, often = (np.concatenate(x) for x in zip(*found))
        terms, back = np.unique(terms, return_inverse=True)
        count = lambda weights: pa.array(np.bincount(back, weights=weights, minlength=len(terms)).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(W.signed(terms)), count(labels), count(np.ones(len(back))), count(labels * often), count(often)],
            ["term", "toxic", "n", "toxic_often", "n_often"])


class Vectors:
    """Counts of known terms in texts."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary, self.hasher = vocabulary, W.Hasher(1, lower=True)
        self.seen = np.zeros(1 << 16, bool)
        self.seen[vocabulary >> np.uint64(48)] = True

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and count of each term in each row, sorted by row. Term k
        of the vocabulary has number 2k, and 2k + 1 where it is used often."""
        terms, row = _terms(column, self.hasher)
        maybe = self.seen[terms >> np.uint64(48)]
        terms, row = terms[maybe], row[maybe]
        at = np.searchsorted(self.vocabulary, terms)
        at[at == len(self.vocabulary)] = 0
        real = self.vocabulary[at] == terms if len(self.vocabulary) else np.zeros(len(at), bool)
        numbers = max(1, 2 * len(self.vocabulary))
        keys, count = np.unique(row[real] * numbers + 2 * at[real], return_counts=True)
        often = count >= OFTEN
        keys, count = np.concatenate([keys, keys[often] + 1]), np.concatenate([count, count[often]])
        order = np.argsort(keys)
        return keys[order] // numbers, keys[order] % numbers, count[order]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [begin, end), and the range that each is from."""
    size = ends - begins
    return np.repeat(begins - np.cumsum(size) + size, size) + np.arange(size.sum()), np.repeat(np.arange(len(size)), size)


class Examples:
    """Labelled vectors by term, examples in the order of their rows."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, row: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int):
        held = np.bincount(row, minlength=len(ids)) > 0
        self.ids, self.toxic = ids[held], toxic[held].astype(float)
        self.prior = (toxic[~held].sum() + 1) / ((~held).sum() + 10)
        example = (np.cumsum(held) - 1)[row]
        common = np.argsort(-np.bincount(term, minlength=terms), kind="stable")[:COMMON]
        self.column = np.full(terms, -1)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(self.ids)))
        column = self.column[term]
        self.common[column[column >= 0], example[column >= 0]] = weight[column >= 0]
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.example, self.weight = example[rare], weight[rare]
        self.first = np.searchsorted(term[rare], np.arange(terms + 1))

    def nearest(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per row, the most similar examples by cosine, best first; ties by id order."""
        first = np.searchsorted(row, np.arange(rows + 1))
        for low in range(0, rows, BLOCK):
            high = min(low + BLOCK, rows)
            own = slice(first[low], first[high])
            column = self.column[term[own]]
            texts = np.zeros((high - low, len(self.common)))
            texts[row[own][column >= 0] - low, column[column >= 0]] = weight[own][column >= 0]
            for i, cosine in enumerate(texts @ self.common, low):
                terms, weights = term[first[i]:first[i + 1]], weight[first[i]:first[i + 1]]
                posting, of = _ranges(self.first[terms], self.first[terms + 1])
                if len(posting):
                    cosine += np.bincount(self.example[posting], weights=weights[of] * self.weight[posting], minlength=len(cosine))
                least = np.partition(cosine, -NEIGHBOURS)[-NEIGHBOURS] if len(cosine) > NEIGHBOURS else 0
                some = np.flatnonzero((cosine >= least) & (cosine > 0))
                best = some[np.lexsort((some, -cosine[some]))[:NEIGHBOURS]]
                yield best, cosine[best]

    def score(self, best: np.ndarray, cosine: np.ndarray) -> float:
        votes = cosine ** 2 / (1.05 - np.minimum(cosine, 1)) * 0.05
        return float((votes @ self.toxic[best] + PRIOR * self.prior) / (votes.sum() + PRIOR))


def _unit(row: np.ndarray, term: np.ndarray, count: np.ndarray, idf: np.ndarray, rows: int) -> np.ndarray:
    weight = (1 + np.log(count)) * idf[term]
    return weight / np.sqrt(np.bincount(row, weights=weight ** 2, minlength=rows))[row]


def _frequencies(vocabulary: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, total, rows = Vectors(vocabulary), np.zeros(2 * len(vocabulary), np.int64), 0
        for batch in batches:
            for part in W.slices(batch, "text"):
                total += np.bincount(vectors(part.column("text"))[1], minlength=2 * len(vocabulary))
                rows += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(rows, total))], ["term", "n"])
    return work


def _scored(vocabulary: np.ndarray, idf: np.ndarray, examples: Examples):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = Vectors(vocabulary)
        for batch in batches:
            for part in W.slices(batch, "text"):
                row, term, count = vectors(part.column("text"))
                weight = _unit(row, term, count, idf, part.num_rows)
                scores, evidence = np.empty(part.num_rows), [[]] * part.num_rows
                for i, (best, cosine) in enumerate(examples.nearest(row, term, weight, part.num_rows)):
                    scores[i] = examples.score(best, cosine)
                    evidence[i] = examples.ids[best].tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                    ["doc_id", "score", "evidence"])
    return work


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (doc_ids of the nearest
    examples) per document. ``labels`` holds doc_id and toxic (0 or 1; null counts as
    unlabelled). Null and empty texts, and texts without a telling term, get the toxic
    share of such examples. Other columns are not read.
    """
    spark = docs.sparkSession
    W.small_batches(spark)
    texts = docs.select("doc_id", "text")
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    share = min(1.0, EXAMPLES / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    examples = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    size = chosen.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, toxic = float(size.n), float(size.toxic)

    def chi2(a: str, held: str) -> Column:
        """Of the table of toxic and clean examples with and without a term."""
        apart = F.col(a) * n - F.col(held) * toxic
        return n * apart ** 2 / F.greatest(toxic * (n - toxic) * F.col(held) * (n - F.col(held)), F.lit(1.0))

    counts = ["toxic", "n", "toxic_often", "n_often"]
    terms = (examples.select("text", "toxic").mapInArrow(_example_terms, "term long, " + ", ".join(f"{x} long" for x in counts))
             .groupBy("term").agg(*[F.sum(x).alias(x) for x in counts])
             .select("term", F.greatest(chi2("toxic", "n"), chi2("toxic_often", "n_often")).alias("chi2"))
             .where(F.col("chi2") >= CHI2).toArrow())
    vocabulary = terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary, telling = vocabulary[order], np.sqrt(terms["chi2"].to_numpy()[order])

    counts = dict(texts.select("text").mapInArrow(_frequencies(vocabulary), "term long, n long")
                  .groupBy("term").agg(F.sum("n")).collect())
    idf = np.log((1 + counts.get(-1, 0)) / (1 + np.array([counts.get(i, 0) for i in range(2 * len(vocabulary))]))) + 1e-3
    idf *= np.repeat(telling, 2)

    vectors = examples.mapInArrow(_example_vectors(vocabulary), "doc_id long, toxic int, terms array<int>, counts array<int>")
    rows = sorted(vectors.collect())
    row = np.repeat(np.arange(len(rows)), [len(x.terms) for x in rows]).astype(np.int64)
    term = np.array([t for x in rows for t in x.terms], np.int64)
    count = np.array([c for x in rows for c in x.counts], np.int64)
    index = Examples(np.array([x.doc_id for x in rows], np.int64), np.array([x.toxic for x in rows], np.int64),
                     row, term, _unit(row, term, count, idf, len(rows)), 2 * len(vocabulary))
    return texts.mapInArrow(_scored(vocabulary, idf, index), "doc_id long, score double, evidence array<long>")


def _example_vectors(vocabulary: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = Vectors(vocabulary)
        for batch in batches:
            for part in W.slices(batch, "text"):
                row, term, count = vectors(part.column("text"))
                sizes = np.bincount(row, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"), W.lists(pa.array(term.astype(np.int32)), sizes),
                     W.lists(pa.array(count.astype(np.int32)), sizes)], ["doc_id", "toxic", "terms", "counts"])
    return work


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids, kept from training to measure scores on."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt without the held-out quarter."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scores = toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"), "evidence")
