"""Mine phrases whose words stand together more often than apart.

Texts are parsed into overlapping chunks: a chunk ends where a hash of three
words in a row says so, and the next one begins with those three words. Borders
depend on the words alone, so repeated passages fall into equal chunks, which
are kept once with their frequency. Phrases of up to four words are then counted
inside the distinct chunks, weighted. A phrase belongs to the chunk in which it
starts before the closing three words; the overlap is just long enough to hold
its end, so every occurrence counts once.

Phrases come in three passes: words, pairs, then three and four words. Each
pass leaves out phrases with a part that is too rare, known from a bitmap of
hashes of the frequent parts. Its size is fixed, and a collision only lets a rare phrase
through to be counted, so counts are exact however large the collection is.

Everything is per language. Defined results: null texts have no phrase; texts
without a language form the language ``und``; repeated documents all count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts, written
from txrisk.session import ship_package

MAX_WORDS = 4
OVERLAP = MAX_WORDS - 1
MIN_COUNT = 30
TOP = 2000
#: A longer phrase stands for a part of it that it covers to this percentage.
COVERED = 80
#: Words in a chunk, on average.
CHUNK_WORDS = 32
#: Chunk words that a task counts at a time.
COUNT_WORDS = 1_000_000
#: Bits of the map of frequent parts (8 MB), of which Spark stores 32,768 a row.
BITS = 1 << 26
#: Stands for every end of a piece, and cannot be in a word.
BREAK = b"."
#: Letters A-Z become small, marks and line ends that part the pieces become breaks.
PHRASE_BYTES = bytes(b + 32 if 65 <= b <= 90 else BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))


def tokens_of(text: bytes) -> list[bytes]:
    """Words and breaks of a text, with breaks enough at its end to close the last chunk."""
    return text.translate(PHRASE_BYTES).replace(BREAK, b" . ").split() + [BREAK] * OVERLAP


def chunk_starts(tokens: list[bytes]) -> list[int]:
    """Where the chunks of a text begin, and where the closing words of the last one do."""
    hashes = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
    last = len(tokens) - OVERLAP
    mixed = (hashes[:last] * np.uint32(0x9E3779B1) + hashes[1:last + 1]) * np.uint32(0x85EBCA77) + hashes[2:last + 2]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    inner = np.flatnonzero(mixed[1:] < (1 << 32) // CHUNK_WORDS) + 1
    return [0, *inner.tolist(), last] if last > 0 else []


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of every text."""
    for batch in batches:
        langs, chunks = [], []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            tokens = tokens_of(text.as_py())
            starts = chunk_starts(tokens)
            chunks += [b" ".join(tokens[a:b + OVERLAP]) for a, b in zip(starts, starts[1:])]
            langs += [lang] * (len(starts) - 1)
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary())], names=["lang", "chunk"])


def parse_texts(docs: DataFrame) -> DataFrame:
    """(lang, chunk, copies): the distinct chunks of ``docs`` (lang, text), with their frequency."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    return texts.mapInArrow(_parse, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("copies"))


def _hash(lang: str, phrases: list[bytes]) -> np.ndarray:
    """The same as :func:`frequent_parts` has from Spark."""
    from xxhash import xxh64_intdigest

    seed = xxh64_intdigest(lang.encode(), 42)
    return np.array([xxh64_intdigest(p, seed) for p in phrases], dtype=np.uint64) % np.uint64(BITS)


def frequent_parts(counts: DataFrame) -> np.ndarray:
    """A bitmap of the hashes of all phrases in ``counts``: at most 8 MB, however many there are."""
    place = F.pmod(F.xxhash64("lang", "phrase"), F.lit(BITS))  # BITS divides 2^64, so the sign doesn't matter
    rows = (counts.select(place.alias("place")).groupBy(F.expr("place div 32768").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")))
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for part, found in rows.toLocalIterator():
        bits[part * 4096:(part + 1) * 4096] = np.frombuffer(found, dtype=np.uint8)
    return bits


def _count(lengths: tuple[int, ...], parts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of the given lengths in chunks, those whose parts are all frequent, added up within a task's portions.

    ``parts`` broadcasts the map of frequent phrases one word shorter than the
    least of ``lengths``; words need none.
    """
    def count(lang: str, chunks: list[bytes], copies: np.ndarray) -> Iterator[pa.RecordBatch]:
        split = [c.split(b" ") for c in chunks]
        sizes = np.array([len(s) for s in split])
        vocabulary = {BREAK: 0}
        ids = np.array([vocabulary.setdefault(t, len(vocabulary)) for s in split for t in s], dtype=np.int64)
        words = list(vocabulary)
        weight = np.repeat(copies, sizes)
        starts = np.ones(len(ids), dtype=bool)  # of phrases that belong to the chunk
        for k in range(1, OVERLAP + 1):
            starts[np.cumsum(sizes) - k] = False
        # A phrase of n words is known by its number among those of n - 1 words and its last word.
        phrases, known = words, ids
        whole = ids > 0
        frequent = None
        for n in range(1, max(lengths) + 1):
            if n > 1:
                whole = whole[:-1] & (ids[n - 1:] > 0)
                if frequent is not None:
                    whole &= frequent[:len(whole)] & frequent[n - min(lengths) + 1:][:len(whole)]
                at = np.flatnonzero(whole)
                keys, inverse = np.unique(known[at] * len(words) + ids[at + n - 1], return_inverse=True)
                known = np.zeros(len(whole), dtype=np.int64)
                known[at] = inverse
                phrases = [phrases[a] + b" " + words[b] for a, b in zip((keys // len(words)).tolist(), (keys % len(words)).tolist())]
            if n == min(lengths) - 1:
                place = _hash(lang, phrases)
                bit = parts.value[place // np.uint64(8)] >> (place % np.uint64(8)).astype(np.uint8) & 1
                frequent = whole & (bit > 0)[known] if phrases else whole
            if n in lengths:
                at = np.flatnonzero(whole & starts[:len(whole)])
                total = np.zeros(len(phrases), dtype=np.int64)
                np.add.at(total, known[at], weight[at])
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array([phrases[k] for k in found.tolist()], pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(found), n, dtype=np.int32)), pa.array(total[found])], names=["lang", "phrase", "words", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list[bytes], list[int]]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, (chunks, copies) in held.items():
                yield from count(lang, chunks, np.array(copies))
            held.clear()

        for batch in batches:
            for lang, chunk, copies in zip(*(c.to_pylist() for c in batch.columns)):
                chunks, weights = held.setdefault(lang, ([], []))
                chunks.append(chunk)
                weights.append(copies)
                size += chunk.count(b" ") + 1
                if size > COUNT_WORDS:
                    yield from counted()
                    size = 0
        yield from counted()
    return run


def count_phrases(chunks: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of all phrases that occur ``min_count`` times, and (lang, n) with all words."""
    spark = chunks.sparkSession
    schema = "lang string, phrase string, words int, f long"

    def counted(lengths: tuple[int, ...], parts=None) -> DataFrame:
        return chunks.mapInArrow(_count(lengths, parts), schema).groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))

    words = written(counted((1,)), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    levels = [words.where(F.col("f") >= min_count)]
    for lengths in ((2,), (3, 4)):
        parts = spark.sparkContext.broadcast(frequent_parts(levels[-1]))
        levels.append(written(counted(lengths, parts).where(F.col("f") >= min_count), "phrases"))
    return reduce(DataFrame.unionByName, levels), totals


def _part(first: Column | int, words: Column | int) -> Column:
    """So many words of ``phrase`` from the given one on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they
    hold together least; ``score`` is 2,000,000 a / (l + r), rounded down.
    """
    counts, totals = count_phrases(written(parse_texts(docs), "phrase-chunks"), min_count)
    counts = written(counts, "frequent-phrases")
    candidates = counts.where("words > 1").withColumnRenamed("f", "a")

    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), "words")
    cuts = cuts.withColumns({"left": _part(1, F.col("cut")), "right": _part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    exact = "decimal(38, 0)"
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(2000000 * cast(a as decimal(20, 0)) as {exact}) div cast(l + r as {exact})"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))

    # Every shorter phrase of two words or more inside a candidate, with the candidate's count.
    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: F.struct(first.alias("first"), size.alias("size")))))
    inside = candidates.where("words > 2").select("lang", "phrase", "a", F.explode(places).alias("at")).select(
        "lang", _part(F.col("at.first"), F.col("at.size")).alias("phrase"), F.col("a").alias("longer"))
    covering = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {COVERED} * cast(a as decimal(20, 0))")
    kept = scored.join(covering, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations(read_texts(spark, data_dir, "lang", "text"))
