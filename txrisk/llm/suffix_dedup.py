"""Remove every byte of text inside a long string that also occurs elsewhere.

Two suffixes that share their first ``LENGTH`` bytes begin with a repeated
string. Sorting all suffixes of a large collection is not needed to find them:
equal strings hold the same anchor, the place of their smallest 32-byte hash, at
the same offset. So strings are dealt out by the hash at their anchor, and only
texts around anchors that occur again are sorted.

Texts that share an anchor are aligned at it and sorted by column-wise
construction: starting from the right, each round puts one more symbol before
every text and updates the order of the suffixes (their Burrows-Wheeler order)
and the common prefix of neighbours from the round before. A suffix whose
common prefix with a neighbour reaches ``LENGTH`` starts a repeated string.

Stretches that are equal as a whole are settled by digest and take part once, so
copies of a text cost no sorting. An anchor with more than ``GROUP_ROWS``
different surroundings is divided: each half of its string starts is dealt out
again by the longer text that all strings of that half contain.

Texts count as UTF-8 bytes, and what is left may end inside a character.
Defined results: null texts are empty; strings never cross documents; of
repeated rows all are repeats of each other, and so is text repeated inside one
document, overlaps included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts, written
from txrisk.session import ship_package

LENGTH = 400
ANCHOR = 32
GROUP_ROWS = 20_000
#: String starts handled at once in a long text.
STRETCH = 1 << 22
BYTE_VALUES = np.random.default_rng(32).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15
END = 256  # stands where a text has no byte; equal to nothing


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position."""
    state, factor, width = BYTE_VALUES[data], FACTOR, 1
    while width < ANCHOR:
        state = state[:-width] * np.uint64(factor) + state[width:]
        factor, width = factor * factor % (1 << 64), width * 2
    return (state ^ state >> np.uint64(31)) * np.uint64(FACTOR)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: hash, position, first and last string start."""
    starts = len(data) - length + 1
    span = length - ANCHOR + 1
    hashes = anchor_hashes(data)
    ranked = hashes & ~np.uint64(0xFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.append(ranked, np.full(-len(ranked) % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[:starts], ahead[span - 1:span - 1 + starts]) & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(at)) + 1)
    return hashes[at[first]], at[first], first, np.append(first[1:], starts) - 1


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            parts: list[tuple] = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (text.as_py() or "").encode()
                for begin in range(0, len(raw) - length + 1, STRETCH):
                    data = np.frombuffer(raw, dtype=np.uint8)[begin:begin + STRETCH + length - 1]
                    key, at, low, high = anchors(data, length)
                    at, low, high = at + begin, low + begin, high + begin
                    digest = [xxh3_64_intdigest(raw[a:b + length], p - a)
                              for a, b, p in zip(low.tolist(), high.tolist(), at.tolist())]
                    parts.append((np.full(len(at), row), key.view(np.int64), np.array(digest, dtype=np.uint64).view(np.int64), at, low, high))
            if parts:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*parts), types)],
                                                 names=["row", "anchor", "digest", "at", "low", "high"])
    return run


def repeated_starts(columns: np.ndarray, group: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Column-wise suffix sorting of aligned texts.

    ``columns``: symbols by column and text; ``group``: ascending group number
    of each text. Yields, from the right, each column and the texts whose suffix
    there shares ``length`` symbols with another of its group.
    """
    order, shared = np.arange(len(group)), np.zeros(len(group) + 1, dtype=np.int32)
    for column in range(len(columns) - 1, -1, -1):
        symbol = columns[column][order]
        rank = group[order] * (END + 1) + symbol
        if (rank[1:] >= rank[:-1]).all():
            carried = shared[1:-1]
        else:
            moved = np.argsort(rank, kind="stable")
            order, rank, symbol = order[moved], rank[moved], symbol[moved]
            # texts with one symbol keep their order; what lies between them before counts
            bounds = np.stack([np.minimum(moved[:-1], moved[1:]) + 1, np.maximum(moved[:-1], moved[1:]) + 1], axis=1)
            carried = np.minimum.reduceat(shared, bounds.ravel())[::2]
        same = (rank[1:] == rank[:-1]) & (symbol[1:] != END)
        shared = np.concatenate([[0], np.where(same, carried + 1, 0), [0]]).astype(np.int32)
        found = np.maximum(shared[:-1], shared[1:]) >= length
        if found.any():
            yield column, order[found]


def _sort_groups(length: int):
    """Spans covered by repeated strings, for a stream of texts sorted by anchor."""
    reach = length - ANCHOR

    def spans(rows: list[dict]) -> pa.RecordBatch:
        columns = np.full((reach + length, len(rows)), END, dtype=np.int16)
        for k, r in enumerate(rows):
            left = r["low"] - r["at"] + reach
            columns[left:left + len(r["body"]), k] = np.frombuffer(r["body"], dtype=np.uint8)
        group = np.unique([r["anchor"] for r in rows], return_inverse=True)[1]
        by_group = np.argsort(group, kind="stable")
        texts, starts = [], []
        for column, found in repeated_starts(columns[:, by_group], group[by_group], length):
            texts.append(by_group[found])
            starts.append(np.full(len(found), column - reach))
        if not texts:
            return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int32())], names=["row", "start", "end"])
        texts, starts = np.concatenate(texts), np.concatenate(starts)
        order = np.lexsort((starts, texts))
        texts, starts = texts[order], starts[order]
        first = np.append(0, np.flatnonzero((np.diff(texts) != 0) | (np.diff(starts) != 1)) + 1)
        last = np.append(first[1:], len(texts)) - 1
        at = np.array([r["at"] for r in rows])[texts[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r["row"] for r in rows])[texts[first]]), pa.array(starts[first] + at, pa.int32()),
             pa.array(starts[last] + at + length, pa.int32())], names=["row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= GROUP_ROWS and row["anchor"] != held[-1]["anchor"]:
                    yield spans(held)
                    held = []
                held.append(row)
        if held:
            yield spans(held)
    return run


def _settle(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of stretches that are equal as a whole, and one member of each kind."""
    kinds = written(members.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min_by(F.struct(*(c for c in members.columns if c not in ("anchor", "digest"))),
                                               F.struct("row", "at")).alias("one")), "stretch-kinds")
    equal = members.select("anchor", "digest", "row", "low", "high").join(
        kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"])
    return equal.select("row", "low", "high"), kinds.select("anchor", "digest", "one.*")


def _halves(large: DataFrame, length: int) -> DataFrame:
    """Deal the strings of large groups out again, by the longer text that each half's strings share."""
    middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
    halves = F.array(F.struct(F.col("first"), middle.alias("last")), F.struct((middle + 1).alias("first"), F.col("last")))
    parts = (large.withColumn("half", F.explode(halves)).where("half.first <= half.last")
             .withColumn("from", F.greatest(F.col("low"), F.col("at") + F.col("half.first")))
             .withColumn("to", F.least(F.col("high"), F.col("at") + F.col("half.last"))).where("from <= to"))
    common = F.substring(F.col("body"), F.col("at") + F.col("half.last") - F.col("low") + 1,
                         F.lit(length) - (F.col("half.last") - F.col("half.first")))
    body = F.substring(F.col("body"), F.col("from") - F.col("low") + 1, F.col("to") - F.col("from") + length)
    return parts.select(F.xxhash64("anchor", "half.first", common).alias("anchor"),
                        F.xxhash64(F.col("at") - F.col("from"), body).alias("digest"), "row", "at",
                        F.col("from").alias("low"), F.col("to").alias("high"), "half.first", "half.last", body.alias("body"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """Spans (row, start, end) covered by repeated strings, and the texts that may have some.

    ``texts``: row (equal for equal rows only) and text. Spans may overlap.
    """
    ship_package(texts.sparkSession)
    found = written(texts.mapInArrow(_find_anchors(length), "row bigint, anchor bigint, digest bigint, at int, low int, high int"), "anchors")
    # written, so that the join deals both sides out anew and Spark can split a frequent anchor
    again = written(found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).where("n > 1"), "anchors-again")
    members = written(found.join(again.drop("n"), "anchor"), "repeated-anchors")
    spans = members.where("not mixed").select("row", "low", "high")

    equal, kinds = _settle(members.where("mixed").drop("mixed"))
    spans = spans.unionByName(equal)
    affected = written(texts.join(members.select("row").distinct(), "row"), "affected-texts")
    body = F.substring(F.col("text").cast("binary"), F.col("low") + 1, F.col("high") - F.col("low") + length)
    open_groups = written(kinds.join(affected.dropDuplicates(["row"]), "row").select(
        "anchor", "digest", "row", "at", "low", "high", F.lit(ANCHOR - length).alias("first"), F.lit(0).alias("last"),
        body.alias("body")), "stretches")
    ready = []
    while True:
        large = written(open_groups.groupBy("anchor").count().where(F.col("count") > group_rows).select("anchor"), "large-groups")
        if large.isEmpty():
            ready.append(open_groups)
            break
        ready.append(open_groups.join(large, "anchor", "left_anti"))
        halves = written(_halves(open_groups.join(large, "anchor"), length), "stretches")
        equal, open_groups = _settle(halves)
        spans = spans.unionByName(equal)
    sorted_groups = None
    for groups in ready:
        result = (groups.select("anchor", "row", "at", "low", "body").repartition("anchor").sortWithinPartitions("anchor")
                  .mapInArrow(_sort_groups(length), "row bigint, start int, end int"))
        sorted_groups = result if sorted_groups is None else sorted_groups.unionByName(result)
    whole = spans.select("row", F.col("low").alias("start"), (F.col("high") + length).cast("int").alias("end"))
    return whole.unionByName(sorted_groups), affected


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            raw, kept, last, runs = text.encode(), [], 0, 0
            for start, end in ((s["start"], s["end"]) for s in spans):  # sorted by start
                if start > last or not runs:
                    kept.append(raw[last:start])
                    runs += 1
                last = max(last, end)
            kept.append(raw[last:])
            left = b"".join(kept)
            rows.append((row, left, len(raw) - len(left), runs))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
                names=["row", "kept", "n_removed", "n_spans"])


def cut_repeats(texts: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(row, kept, n_removed, n_spans) of every text that loses bytes; kept is binary."""
    spans, affected = repeated_spans(texts, length, group_rows)
    merged = spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return affected.dropDuplicates(["row"]).join(merged, "row").select("row", "text", "spans").mapInArrow(
        _cut, "row bigint, kept binary, n_removed bigint, n_spans bigint")


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses, and the digest of what it keeps."""
    docs = read_texts(spark, data_dir, "doc_id", "text").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    cut = cut_repeats(docs.select("row", "text")).select("row", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole")).join(
        cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"))
