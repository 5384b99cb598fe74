"""Phrases of words that occur together more often than apart, per language.

Set-oriented mining by relations of occurrences. Relation k holds where each phrase of k
words begins, in the order of the text. Its phrases are counted, and the frequent ones are
kept as a filter. Relation k + 1 is the merge join of relation k with itself on the same
piece of text and the next position, after a semi-join with the frequent phrases: a phrase
can only be frequent if both its parts are. Relation 1 is the text itself; the others are
written.

A row of a relation is one document, so a document's occurrences always meet in one task
and a join needs no shuffle. The positions of two pieces are never next to each other.
Words are 64-bit hashes; those of phrases that are left are spelt out at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W
from civicflow.operators.ranking import top_n_per_group
from civicflow.session import work_dir

#: Bytes that end a piece of text, and bytes of words.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
LETTERS = ~(BREAKS | np.isin(np.arange(256), list(b" \t")))

#: Bits of a filter of frequent phrases: eight for each, at most 2**28 (32 MB). A filter
#: that is too full lets more phrases through to be counted, and loses none.
BITS_EACH, MOST_BITS = 8, 28


#: Occurrences counted at once in a task.
AT_ONCE = 1 << 18

#: Of a batch: language of each row; row, position and words of each occurrence.
Occurrences = tuple[pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]


def _spans(column: pa.Array, hasher: W.Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every word, and the rows' first words."""
    data, offsets = W.buffers(column)
    begins, ends, first = W.word_spans(data, offsets, LETTERS)
    return begins, ends, hasher.ranges(data, begins, ends), first


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    """Relation 1."""
    hasher = W.Hasher(4, lower=True)
    for batch in batches:
        for part in W.slices(batch, "text"):
            data, offsets = W.buffers(part.column("text"))
            begins, _, hashes, first = _spans(part.column("text"), hasher)
            low = int(offsets[0])
            breaks = np.concatenate([[0], np.cumsum(BREAKS[data[low:int(offsets[-1])]])])[begins - low]
            at = np.arange(len(begins)) + np.cumsum(np.diff(breaks, prepend=-1) > 0)
            yield part.column("lang"), np.repeat(np.arange(part.num_rows), np.diff(first)), at, [W.signed(hashes)]


def _read_relation(k: int) -> Callable:
    """Relation k as it was written, with the steps between positions."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        for batch in batches:
            sizes = batch.column("step").value_lengths().to_numpy()
            yield (batch.column("lang"), np.repeat(np.arange(batch.num_rows), sizes),
                   np.cumsum(batch.column("step").flatten().to_numpy(), dtype=np.int64),
                   [batch.column(f"w{i + 1}").flatten().to_numpy() for i in range(k)])
    return read


def _keys(langs: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """One hash per phrase and language."""
    key = langs
    for word in words:
        key = W.mix(key * np.uint64(3) + word.view(np.uint64))
    return key


def _langs(column: pa.Array) -> np.ndarray:
    data, offsets = W.buffers(column)
    return W.Hasher(5).ranges(data, offsets[:-1], offsets[1:])


def _counted(read: Callable, k: int) -> Callable:
    """How often each phrase of k words occurs, in parts of a task."""
    def summed(names: list[str], held: list[list[np.ndarray]]) -> pa.RecordBatch:
        lang, *words = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(_keys(lang.astype(np.uint64), words))
        # equal phrases are neighbours now; should two hashes agree, some are counted in parts
        lang, *words = (x[order] for x in (lang, *words))
        starts = np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in (lang, *words)], axis=0)]))
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(lang[starts])), *(pa.array(x[starts]) for x in words),
             pa.array(np.diff(starts, append=len(order)))], ["lang", *_names(k), "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[str, int] = {}
        held, size = [], 0
        for lang, row, _, words in read(batches):
            code = np.array([codes.setdefault(x, len(codes)) for x in lang.to_pylist()], np.int64)
            held.append([code[row], *words])
            size += len(row)
            if size > AT_ONCE:
                yield summed([*codes], held)
                held, size = [], 0
        if size:
            yield summed([*codes], held)
    return work


def _names(k: int) -> list[str]:
    return [f"w{i + 1}" for i in range(k)]


def _extended(read: Callable, k: int, bits: int, filled: np.ndarray) -> Callable:
    """Relation k + 1: frequent phrases of relation k that go on with the next one."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, row, at, words in read(batches):
            often = np.flatnonzero(_within(_keys(_langs(lang)[row], words), bits, filled))
            row, at, words = row[often], at[often], [x[often] for x in words]
            go_on = np.flatnonzero((row[1:] == row[:-1]) & (at[1:] == at[:-1] + 1))
            counts = np.bincount(row[go_on], minlength=len(lang))
            longer = [*(x[go_on] for x in words), words[-1][go_on + 1]]
            step = np.diff(at[go_on], prepend=0).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [lang, W.lists(pa.array(step), counts), *(W.lists(pa.array(x), counts) for x in longer)],
                ["lang", "step", *_names(k + 1)])
    return work


def _within(keys: np.ndarray, bits: int, filled: np.ndarray) -> np.ndarray:
    key = keys >> np.uint64(64 - bits)
    return filled[key >> np.uint64(3)] >> (key & np.uint64(7)).astype(np.uint8) & 1


def _filter(often: DataFrame, k: int) -> tuple[int, np.ndarray]:
    """The frequent phrases as a set of bits: its size as a power of two, and the bits."""
    bits = min(MOST_BITS, max(10, (BITS_EACH * often.count()).bit_length()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(batch.column("words").flatten().to_numpy().reshape(-1, k).T.copy())
            key = _keys(_langs(batch.column("lang")), words) >> np.uint64(64 - bits)
            yield pa.RecordBatch.from_arrays([pa.array((key >> np.uint64(3)).astype(np.int32)),
                                              pa.array(1 << (key & np.uint64(7)).astype(np.int32), pa.int32())], ["byte", "bit"])

    rows = often.select("lang", "words").mapInArrow(work, "byte int, bit int").groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    filled = np.zeros(1 << bits - 3, np.uint8)
    table = rows.toArrow()
    filled[table.column("byte").to_numpy()] = table.column("bits").to_numpy()
    return bits, filled


def phrases(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words per language: ``lang``, ``rank``
    (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two parts),
    ``n`` (words of the language) and ``score``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and those into words at
    blanks and tabs; A-Z count as lower case. Phrases lie within a piece and occur at least
    ``least`` times. The score is 1000000 a^2 / (l r), rounded down, for the cut into two
    parts where it is lowest, the first of equal ones. A phrase goes when a longer one
    around it has at least ``absorbed`` per cent of its occurrences. Higher scores come
    first, then higher ``a``, then the phrase in byte order.

    Null texts count as empty, a null language as ``und``. Every row counts, repeated ones
    too; other columns are not read. The relations go to the checkpoint folder.
    """
    spark = docs.sparkSession
    W.small_batches(spark)
    folder = work_dir(spark, "phrases")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    relation, read, counts = texts, _read_texts, []
    for k in range(1, longest + 1):
        found = (relation.mapInArrow(_counted(read, k), "lang string, " + "".join(f"{w} long, " for w in _names(k)) + "n long")
                 .groupBy("lang", *_names(k)).agg(F.sum("n").alias("n")))
        if k == 1:
            found = saved(found, "counts-1")
            total = found.groupBy("lang").agg(F.sum("n").alias("n_words"))
        often = found.where(F.col("n") >= least).select("lang", F.array(*_names(k)).alias("words"), "n")
        counts.append(often if k == 1 else saved(often, f"counts-{k}"))
        if k < longest:
            kind = "lang string, step array<int>" + "".join(f", {w} array<long>" for w in _names(k + 1))
            relation = saved(relation.mapInArrow(_extended(read, k, *_filter(counts[-1], k)), kind), f"words-{k + 1}")
            read = _read_relation(k + 1)

    known = counts[0]
    for more in counts[1:]:
        known = known.unionByName(more)
    candidates = saved(_scored(known).join(_around(counts), ["lang", "words"], "left")
                       .where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True))).drop("around"), "scored")
    named = _spelt(candidates, texts)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (top_n_per_group(named, ["lang"], order, most, bucket_col="phrase", rank_col="rank").join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("n_words").alias("n"), "score"))


def _scored(known: DataFrame) -> DataFrame:
    """Phrases of two words and more with their weakest cut: lang, words, a, l, r, score."""
    cuts = (known.where(F.size("words") > 1)
            .select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .withColumns({"first": F.expr("slice(words, 1, cut)"), "rest": F.expr("slice(words, cut + 1, size(words))")}))
    part = lambda name, n: known.select("lang", F.col("words").alias(name), F.col("n").alias(n))
    cuts = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) "
                                        "div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")))
    return (cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "words", "a", "best.l", "best.r", "best.score"))


def _around(counts: list[DataFrame]) -> DataFrame:
    """For every phrase inside longer ones, the most occurrences of such a one."""
    inner = [longer.select("lang", F.expr(f"slice(words, {at}, {size})").alias("words"), "n")
             for k, longer in enumerate(counts, 1) for size in range(2, k) for at in range(1, k - size + 2)]
    if not inner:
        return counts[0].where("false").select("lang", "words", F.col("n").alias("around"))
    out = inner[0]
    for more in inner[1:]:
        out = out.unionByName(more)
    return out.groupBy("lang", "words").agg(F.max("n").alias("around"))


def _spelt(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidates with their words spelt out, as ``phrase``."""
    needed = candidates.select(F.lit("").alias("lang"), F.explode("words").alias("word")).distinct().select(
        "lang", F.array("word").alias("words"))
    bits, filled = _filter(needed, 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word that may be needed, once in a task."""
        hasher, nothing = W.Hasher(4, lower=True), _langs(pa.array([""]))
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        known = np.empty(0, np.uint64)
        for batch in batches:
            for part in W.slices(batch, "text"):
                data, _ = W.buffers(part.column("text"))
                begins, ends, hashes, _ = _spans(part.column("text"), hasher)
                words, where = np.unique(hashes, return_index=True)
                new = (_within(_keys(nothing, [words.view(np.int64)]), bits, filled) == 1) & ~np.isin(words, known)
                words, where = words[new], where[new]
                known = np.concatenate([known, words])
                spelt = [lower[data[a:b]].tobytes().decode() for a, b in zip(begins[where].tolist(), ends[where].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(W.signed(words)), pa.array(spelt, pa.string())], ["word", "spelt"])

    spelling = texts.mapInArrow(work, "word long, spelt string").groupBy("word").agg(F.first("spelt").alias("spelt"))
    each = candidates.select("lang", "words", F.posexplode("words").alias("at", "word")).join(spelling, "word")
    phrase = each.groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "spelt"))).alias("parts")).select(
        "lang", "words", F.array_join("parts.spelt", " ").alias("phrase"))
    return candidates.join(phrase, ["lang", "words"])


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two and three words in each language of the documents."""
    return phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
