"""Rank all documents for each item of a query set, sharing work among the items.

A document's score for an item is a sum over the item's terms, so any set of
terms that several items have in common needs to be summed only once. Those
sets are mined by joining, again and again, the two terms or sets that most
items hold side by side. Every join is a node of a graph; for a block of
documents each node's partial scores are computed once, from those of its two
parts, and each item adds up the few nodes that cover it. The best documents
of every task are merged at the end.

Scores are whole numbers: a term's weight falls with the number of documents
that hold it, its share grows with its occurrences and levels off, sooner in
short documents. Items go through in blocks of at most ``BLOCK_TERMS`` terms,
which bounds what the tasks and Spark's driver hold.

Defined results: null texts and texts without a term match nothing, and count
neither as documents nor in the mean length; every document row is ranked on its own,
equal scores by ascending id, those without an id last; a repeated item row
counts once, and different items that share an id, or have none, are ranked
apart and reported under it.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts, written
from txrisk.session import ship_package
from txrisk.sources.tables import table_path

TOP = 20
BLOCK_TERMS = 30_000
#: Shared sets are sought among so many of an item's terms at a time.
SEGMENT = 32
#: Partial scores that a task holds at once.
CELLS = 4_000_000
NO_ID = np.iinfo(np.int64).max

#: Letters A-Z become small, other ASCII characters but digits and letters part the terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: The ranking stated in SQL, over the tables ``documents`` and ``benchmark``.
DOCUMENT_RANKS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
held AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM wanted) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM held, totals GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))))::BIGINT AS score
    FROM wanted JOIN held USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


class SharingPlan(NamedTuple):
    """How the items' scores come about from their terms.

    Node k of the first ``len(term)`` is ``times[k]`` occurrences of a term; the
    others are sums of two earlier nodes, in ``levels`` of (first node, left
    parts, right parts). Item i adds ``cover[starts[i]:starts[i + 1]]``.
    """

    term: np.ndarray
    times: np.ndarray
    levels: list[tuple[int, np.ndarray, np.ndarray]]
    cover: np.ndarray
    starts: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.term) + sum(len(left) for _, left, _ in self.levels)


def terms_of(text: bytes) -> list[bytes]:
    """A text's terms, as UTF-8."""
    return text.translate(TERM_BYTES).split()


def share_terms(items: list[list[int]]) -> SharingPlan:
    """Mine the sets of terms that items share, the most shared pair first."""
    counted = [sorted(Counter(terms).items()) for terms in items]
    leaves = {leaf: k for k, leaf in enumerate(sorted({leaf for terms in counted for leaf in terms}))}
    holders = Counter(leaves[leaf] for terms in counted for leaf in terms)
    segments, owner = [], []
    for item, terms in enumerate(counted):
        ordered = sorted((leaves[leaf] for leaf in terms), key=lambda k: (-holders[k], k))
        for at in range(0, len(ordered), SEGMENT):
            segments.append(set(ordered[at:at + SEGMENT]))
            owner.append(item)

    where: dict[tuple[int, int], set[int]] = defaultdict(set)
    for s, held in enumerate(segments):
        for pair in combinations(sorted(held), 2):
            where[pair].add(s)
    queue = [(-len(at), pair) for pair, at in where.items() if len(at) > 1]
    heapq.heapify(queue)
    parts: list[tuple[int, int]] = []
    while queue:
        size, pair = heapq.heappop(queue)
        at = where[pair]
        if len(at) != -size:  # some of its items have joined one of the two elsewhere
            if len(at) > 1:
                heapq.heappush(queue, (-len(at), pair))
            continue
        node = len(leaves) + len(parts)
        parts.append(pair)
        for s in sorted(at):
            segments[s] -= set(pair)
            for other in segments[s]:
                for old in pair:
                    where[min(old, other), max(old, other)].discard(s)
                where[other, node].add(s)
            segments[s].add(node)
        for other in {o for s in at for o in segments[s]} - {node}:
            if len(where[other, node]) > 1:
                heapq.heappush(queue, (-len(where[other, node]), (other, node)))
        del where[pair]

    # Number the sums by level, so that all of one level are added at once.
    level = [0] * len(leaves)
    for left, right in parts:
        level.append(max(level[left], level[right]) + 1)
    order = sorted(range(len(level)), key=lambda k: (level[k], k))
    place = {old: new for new, old in enumerate(order)}
    by_level: dict[int, list[int]] = defaultdict(list)
    for k in order[len(leaves):]:
        by_level[level[k]].append(k)
    levels = [(place[ks[0]], *(np.array([place[parts[k - len(leaves)][side]] for k in ks]) for side in (0, 1)))
              for _, ks in sorted(by_level.items())]
    cover: list[list[int]] = [[] for _ in items]
    for item, held in zip(owner, segments):
        cover[item] += sorted(place[k] for k in held)
    term, times = np.array(list(leaves), dtype=np.int64).reshape(-1, 2).T
    return SharingPlan(term, times, levels, np.array([k for c in cover for k in c], dtype=np.int64),
                       np.cumsum([0, *map(len, cover)]))


def _occurrences(vocabulary: dict[bytes, int]):
    """Each document's length in terms, and how often it holds the items' terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary) + 1
        for batch in batches:
            ids, lengths = [], []
            for text in batch.column(1).cast(pa.binary()):
                terms = terms_of(text.as_py() or b"")
                ids.append(np.fromiter(map(vocabulary.get, terms, repeat(0)), np.int64, len(terms)))
                lengths.append(len(terms))
            row = np.repeat(np.arange(len(ids)), lengths)
            keys, tf = np.unique(row * size + np.concatenate(ids), return_counts=True)
            known = keys % size > 0
            keys, tf = keys[known], tf[known]
            offsets = pa.array(np.searchsorted(keys, np.arange(len(ids) + 1) * size), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(keys % size - 1, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(tf, pa.int32()))], names=["doc_id", "n", "terms", "tf"])
    return run


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` best rows of each item among (item, doc_id, score) columns."""
    item, doc_id, score = found
    found = found[:, np.lexsort((doc_id, -score, item))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < top]


def _ranked(plan: SharingPlan, weights: np.ndarray, docs: int, words: int, top: int):
    """The best documents of a task for each item."""
    block = max(16, CELLS // max(plan.nodes + len(plan.cover), 1))
    items = len(plan.starts) - 1
    matched = np.flatnonzero(np.diff(plan.starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), dtype=np.int64)
        least = np.ones(items, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                doc_id = part.column(0).fill_null(NO_ID).to_numpy()
                n = part.column(1).to_numpy()
                held, tf = part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(n)), held.value_lengths().to_numpy())
                term = held.flatten().to_numpy()
                norm = 75 + (25 * n * docs) // words
                shares = np.zeros((len(weights), len(n)), dtype=np.int64)
                shares[term, row] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * norm[row]))
                partial = np.empty((plan.nodes, len(n)), dtype=np.int64)
                np.multiply(shares[plan.term], plan.times[:, None], out=partial[:len(plan.term)])
                for first, left, right in plan.levels:
                    np.add(partial[left], partial[right], out=partial[first:first + len(left)])
                scores = np.add.reduceat(partial[plan.cover], plan.starts[matched], axis=0)
                item, doc = np.nonzero(scores >= least[matched, None])
                best = _best(np.hstack([best, [matched[item], doc_id[doc], scores[item, doc]]]), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=items) == top)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        item, doc_id, score = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(score)], names=["item", "doc_id", "score"])
    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(item_id, terms) of items in blocks of at most ``BLOCK_TERMS`` terms, or of one item."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        terms = terms_of(text.encode())
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((item_id, terms))
        size += len(terms)
    if size:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` for each of ``items``."""
    spark = docs.sparkSession
    ship_package(spark)
    id_type = items.schema["item_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    results = [spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")]
    for block in _blocks(items):
        vocabulary: dict[bytes, int] = {}
        numbers = [[vocabulary.setdefault(t, len(vocabulary) + 1) - 1 for t in terms] for _, terms in block]
        held = written(texts.mapInArrow(_occurrences(vocabulary), "doc_id long, n long, terms array<int>, tf array<int>")
                       .where("n > 0"), "search-terms")
        count, words = held.agg(F.count("*"), F.sum("n")).first()
        if not count:
            break
        weights = np.full(len(vocabulary), 0, dtype=np.int64)
        for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
        found = held.mapInArrow(_ranked(share_terms(numbers), weights, count, words, top), "item int, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        ids = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], f"item int, item_id {id_type}")
        results.append(found.withColumn("rank", rank).where(F.col("rank") <= top)
                       .join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    while len(results) > 1:
        results = [a.unionByName(b[0]) if b else a for a, *b in (results[k:k + 2] for k in range(0, len(results), 2))]
    return results[0]


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return rank_documents(read_texts(spark, data_dir, "doc_id", "text"), items)
