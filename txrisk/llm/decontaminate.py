"""Find training documents that contain benchmark items, edited copies included.

Rare word sequences of the items (seeds) are looked up in every document. The
passages around the hits are joined to the items that share a seed, and a
Smith-Waterman alignment over words scores each pair: 1 is a perfect copy of
the whole item, and ``MIN_SCORE`` or more is a leak. So is a quote of any part of
an item whose equal words outnumber its edits by ``QUOTE_WORDS`` or more.

A seed is rare if words drawn at random would form it with a probability of at most
``RARE``, judged from their share of the whole collection. So the same seeds are
chosen however large the collection is, and a passage that leaked many times is
still found. An item without a rare sequence is sought by its rarest one. Items go through in blocks of at
most ``BLOCK_WORDS`` words, which bounds what each task holds.

Words are compared in lower case without surrounding punctuation. Defined
results: null, empty and wordless texts match nothing; items of fewer words
than a seed are one seed; repeated items and documents each report their pairs once;
different items that share an id, or have none, are all sought and reported under it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts, written
from txrisk.session import ship_package
from txrisk.sources.tables import table_path

SEED_WORDS = 5
MIN_SCORE = 0.5
QUOTE_WORDS = 13
BLOCK_WORDS = 1_000_000
RARE = 1e-9
MATCH, MISMATCH, GAP = 1, -1, -1
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’…–—¡¿"
MIX = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[str]:
    return [w for w in [x.strip(PUNCTUATION) for x in (text or "").lower().split()] if w]


def sequences(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word numbers; 0 where a word has none."""
    count = len(ids) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    mixed, known = np.zeros(count, dtype=np.uint64), np.ones(count, dtype=bool)
    for k in range(length):
        part = ids[k:k + count]
        mixed = (mixed ^ part.astype(np.uint64)) * np.uint64(MIX)
        mixed ^= mixed >> np.uint64(29)
        known &= part > 0
    return np.where(known, mixed | np.uint64(1), np.uint64(0))


def _count_words(vocabulary: dict[str, int]):
    """Occurrences of the items' words in a task's documents; number 0 stands for all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                ids = [vocabulary.get(w, 0) for w in words_of(text.as_py())]
                totals += np.bincount(np.array(ids, dtype=np.int64), minlength=len(totals))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["word", "n"])
    return run


def _passages(vocabulary: dict[str, int], seeds: np.ndarray, reach: np.ndarray, lengths: list[int]):
    """Word numbers around the seeds found in each document, as far as the longest item with that seed reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([vocabulary.get(w, 0) for w in words_of(text.as_py())], dtype=np.int32)
                found, at = [], []
                for length in lengths:
                    keys = sequences(ids, length)
                    places = np.flatnonzero(keys)
                    seed = np.searchsorted(seeds, keys[places]) % len(seeds)
                    hit = seeds[seed] == keys[places]
                    found.append(seed[hit])
                    at.append(places[hit])
                at, found = np.concatenate(at), np.concatenate(found)
                order = np.argsort(at - reach[found], kind="stable")
                at, found = at[order], found[order]
                starts, ends = np.maximum(at - reach[found], 0), np.maximum.accumulate(at + reach[found] + SEED_WORDS)
                for part in np.split(np.arange(len(at)), np.flatnonzero(starts[1:] > ends[:-1]) + 1) if len(at) else []:
                    start = int(starts[part[0]])
                    rows.append((doc_id, start, ids[start:ends[part[-1]]].tolist(), seeds[np.unique(found[part])].view(np.int64).tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))],
                    names=["doc_id", "start", "passage", "seeds"])
    return run


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs, and the passage word where the best alignment ends.

    All pairs advance together, one item word a step. Gaps along the passage
    cost the same a word, so a running maximum carries them.
    """
    width, height = max(map(len, passages)), max(map(len, items))
    text, query = np.zeros((len(items), width), dtype=np.int32), np.full((len(items), height), -1, dtype=np.int32)
    for row, (p, q) in enumerate(zip(passages, items)):
        text[row, :len(p)], query[row, :len(q)] = p, q
    slope = np.arange(width, dtype=np.int32) * -GAP
    score = np.zeros((len(items), width), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for k in range(height):
        diagonal = np.zeros_like(score)
        diagonal[:, 1:] = score[:, :-1]
        diagonal += np.where(text == query[:, k, None], MATCH, MISMATCH).astype(np.int32)
        score = np.maximum(np.maximum(diagonal, score + GAP), 0)
        score = np.maximum.accumulate(score + slope, axis=1) - slope
        top = score.argmax(axis=1)
        value = score[np.arange(len(items)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best, end


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = [np.array(x.as_py(), dtype=np.int32) for x in batch.column("passage")]
        items = [np.array(x.as_py(), dtype=np.int32) for x in batch.column("item")]
        order = sorted(range(len(items)), key=lambda i: (len(passages[i]), len(items[i])))
        matched, end = np.zeros(len(items), dtype=np.int64), np.zeros(len(items), dtype=np.int64)
        cells, part = 0, []
        for i in [*order, None]:
            if i is None or part and (len(part) + 1) * len(passages[i]) > 200_000:
                best, last = align([passages[k] for k in part], [items[k] for k in part])
                matched[part] = best
                end[part] = last
                part = []
            part.append(i)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("number"), pa.array(matched / np.array([MATCH * len(x) for x in items])),
             pa.array(matched), pa.array(batch.column("start").to_numpy() + end)],
            names=["doc_id", "number", "score", "matched", "last_word"])


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, list[str]]]]:
    """(item_id, words) of all items, in blocks; only one block is on the driver at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if words := words_of(row["text"]):
            block.append((row["item_id"], words))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _matches(docs: DataFrame, block: list[tuple[int, list[str]]], min_score: float) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {w: k + 1 for k, w in enumerate(sorted({w for _, words in block for w in words}))}
    seen = np.zeros(len(vocabulary) + 1)
    for row in (docs.select("text").mapInArrow(_count_words(vocabulary), "word bigint, n bigint")
                .groupBy("word").agg(F.sum("n").alias("n")).collect()):  # a row a word of the block
        seen[row["word"]] = row["n"]
    total = max(seen.sum(), 1.0)
    numbers, wanted, sizes, lengths = [], [], [], set()  # one entry a seed of an item; the words stand in a table of their own
    for item, (_, words) in enumerate(block):
        ids = np.array([vocabulary[w] for w in words], dtype=np.int32)
        length = min(SEED_WORDS, len(ids))
        share = np.lib.stride_tricks.sliding_window_view(np.maximum(seen[ids], 1) / total, length).prod(axis=1)
        found = np.unique(sequences(ids, length)[share <= max(RARE, share.min())])
        lengths.add(length)
        wanted.append(found)
        numbers.append(np.full(len(found), item))
        sizes.append(np.full(len(found), len(ids)))
    numbers, wanted, sizes = np.concatenate(numbers), np.concatenate(wanted), np.concatenate(sizes)
    seeds, place = np.unique(wanted, return_inverse=True)
    reach = np.zeros(len(seeds), dtype=np.int64)
    np.maximum.at(reach, place, sizes)
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _passages(vocabulary, seeds, reach, sorted(lengths)),
        "doc_id bigint, start bigint, passage array<int>, seeds array<bigint>")
    by_seed = spark.createDataFrame(pa.table({"number": numbers, "seed": wanted.view(np.int64)}))
    by_item = spark.createDataFrame(pa.table({
        "number": np.arange(len(block)), "item": pa.array([[vocabulary[w] for w in words] for _, words in block], pa.list_(pa.int32()))}))
    names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], "number bigint, item_id bigint")
    # Only a key goes along with every seed; should two passages share it, their pairs are aligned for nothing.
    passages = written(found.withColumn("key", F.xxhash64("doc_id", "start", "passage")), "seeded-passages")
    hits = passages.select("key", F.explode("seeds").alias("seed")).join(by_seed, "seed").select("key", "number").distinct()
    pairs = passages.drop("seeds").join(hits.withColumnRenamed("key", "of"), F.col("key") == F.col("of")).drop("key", "of").join(by_item, "number")
    scored = pairs.mapInArrow(_score, "doc_id bigint, number bigint, score double, matched bigint, last_word bigint")
    best = scored.where((F.col("score") >= min_score) | (F.col("matched") >= MATCH * QUOTE_WORDS)).join(names, "number").groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "last_word")).alias("best"))
    return written(best.select("doc_id", "item_id", "best.score", "best.last_word"), "leaks")


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score, last_word) of every benchmark item found in a document.

    ``last_word`` is the position, in words from 0, where the copy ends.
    """
    ship_package(docs.sparkSession)
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, score double, last_word bigint")
    for block in _item_blocks(items):
        found = found.unionByName(_matches(docs, block, min_score))
    return found


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark")).select("item_id", "text")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the document collection."""
    return find_leaks(read_texts(spark, data_dir, "doc_id", "text"), read_benchmark(spark, data_dir))
