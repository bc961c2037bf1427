"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most ``MAX_BITS`` bits are linked, and links are followed to
components.

The index has three kinds of nodes. Upper nodes are masked bit patterns: the
64 bits are cut into six blocks and a node holds all fingerprints that agree in
a given two of them. Two fingerprints with at most four differing bits agree
in two blocks at least, so every link lies inside an upper node; nodes are
spread over the cluster. Inside a node, fingerprints are sorted by Gray rank and
runs of them form a tree whose nodes keep the bits that all members share. A
pair of tree nodes whose shared bits already differ too much is pruned with
everything below it. A node reports at most one link per member (a spanning
forest), never all pairs.

Equal fingerprints are one entry, so exact copies cost nothing here. Defined
results: null, empty and blank texts have fingerprint zero and are linked like
any others; repeated rows share a component; ids are compared as integers; a row
without an id takes the component of an equal fingerprint, if one has an id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts, written
from txrisk.operators.components import connected_components
from txrisk.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
#: Upper nodes with more fingerprints are split into parts that are compared two by two.
NODE_ROWS = 20_000
FAN_OUT = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: each bit is the majority of its shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda total, n: total + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    last = ends[shingle_words - 1:] or ends[-1:]
    votes, total = np.zeros(64, dtype=np.int64), len(last)
    for first in range(0, total, 65_536):
        part = slice(first, first + 65_536)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], last[part])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "bits"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every document; bits is the fingerprint as a signed integer."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _fingerprints(shingle_words), "doc_id bigint, bits bigint")


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the classes of rows ``a`` and ``b``; a class is named by its first row."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _tree(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of (shared mask, pattern) over Gray-sorted fingerprints, leaves first."""
    levels = [(np.full(len(bits), ~np.uint64(0)), bits)]
    while len(levels[-1][1]) > FAN_OUT:
        mask, pattern = levels[-1]
        at = np.arange(0, len(pattern), FAN_OUT)
        ones, any_one = np.bitwise_and.reduceat(pattern, at), np.bitwise_or.reduceat(pattern, at)
        shared = np.bitwise_and.reduceat(mask, at) & ~(ones ^ any_one)
        levels.append((shared, ones & shared))
    return levels


def link_node(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Class labels of a large upper node's fingerprints, by a descent over pairs of tree nodes."""
    levels, labels = _tree(bits), np.arange(len(bits))
    top = np.arange(len(levels[-1][1]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    stack = [(len(levels) - 1, a[a <= b], b[a <= b])]
    children = np.arange(FAN_OUT)
    while stack:
        level, a, b = stack.pop()
        mask, pattern = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            labels = merge_labels(labels, a, b)
            continue
        size = len(levels[level - 1][1])
        for first in range(0, len(a), 20_000):
            below_a = (a[first:first + 20_000, None, None] * FAN_OUT + children[:, None] + 0 * children).ravel()
            below_b = (b[first:first + 20_000, None, None] * FAN_OUT + children + 0 * children[:, None]).ravel()
            fits = (below_a <= below_b) & (below_b < size)
            stack.append((level - 1, below_a[fits], below_b[fits]))
    return labels


def _links(max_bits: int):
    """Links inside the upper nodes of a stream sorted by node and Gray rank."""
    def linked(node: np.ndarray, bits: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.any(node[1:] != node[:-1], axis=1)) + 1
        first = np.concatenate([[0], edges])
        sizes = np.diff(np.concatenate([first, [len(bits)]]))
        left = np.repeat(sizes, sizes) - (np.arange(len(bits)) - np.repeat(first, sizes))  # rows to the node's end
        small = np.repeat(sizes <= 64, sizes)
        labels, step = np.arange(len(bits)), 1
        while len(rows := np.flatnonzero(small & (left > step))):
            near = np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_bits
            labels = merge_labels(labels, rows[near], rows[near] + step)
            step += 1
        for at, size in zip(first[sizes > 64], sizes[sizes > 64]):
            labels[at:at + size] = link_node(bits[at:at + size], max_bits) + at
        tied = np.flatnonzero(labels != np.arange(len(bits)))
        return pa.RecordBatch.from_arrays([pa.array(docs[tied]), pa.array(docs[labels[tied]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        rows = 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                held.append((np.stack(columns[:3], axis=1), columns[3].view(np.uint64), columns[4]))
                rows += batch.num_rows
                if rows < 100_000:
                    continue
            if not rows:
                return
            node, bits, docs = (np.concatenate(x) for x in zip(*held))
            end = rows if batch is None else int(np.flatnonzero(np.any(node != node[-1], axis=1))[-1:].sum() + 1)
            if batch is not None and (node[0] == node[-1]).all():
                end = 0  # one node so far
            if end:
                yield linked(node[:end], bits[:end], docs[:end])
            held, rows = [(node[end:], bits[end:], docs[end:])], rows - end
    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints``: distinct bits with a doc_id each. ``max_bits`` up to 4.
    """
    if max_bits > len(BLOCK_BITS) - 2:
        raise ValueError("at most four bits: two of the six blocks must be sure to agree")
    ship_package(prints.sparkSession)
    low = [sum(BLOCK_BITS[:k]) for k in range(len(BLOCK_BITS))]
    block = [((1 << n) - 1) << at for at, n in zip(low, BLOCK_BITS)]
    masks = [a | b for a, b in itertools.combinations(block, 2)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    nodes = F.array(*(F.struct(F.lit(k).cast("long").alias("mask"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("pattern"))
                      for k, m in enumerate(masks)))
    members = prints.select("doc_id", "bits", F.inline(nodes))
    # a large node becomes parts; its fingerprints meet those of every part once
    large = (members.groupBy("mask", "pattern").count().where(F.col("count") > node_rows)
             .withColumn("parts", F.ceil(F.col("count") / node_rows).cast("int")).drop("count"))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: (F.least(own, other) * F.col("parts") + F.greatest(own, other)).cast("long"))
    placed = members.join(large, ["mask", "pattern"], "left").select(
        "mask", "pattern", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("part"), "bits", "doc_id")
    # the rank of g in the Gray order is the running XOR of its bits from the highest down
    rank = F.col("bits")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return (placed.withColumn("rank", rank).repartition("mask", "pattern", "part")
            .sortWithinPartitions("mask", "pattern", "part", "rank")
            .select("mask", "pattern", "part", "bits", "doc_id").mapInArrow(_links(max_bits), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) per row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that can be reached over links.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = written(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "fingerprint-classes")
    groups = connected_components(near_links(classes.where("doc_id is not null"), max_bits))
    named = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_texts(spark, data_dir, "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
