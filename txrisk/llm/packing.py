"""Pack tokenised documents into fixed-length training sequences.

Hierarchical residual packing: each task packs blocks of its documents'
pieces best-fit into bins. Bins that come out nearly full are final. The
others travel on as single items (only their fill level is shuffled, never
their tokens) and are packed best-fit again in fewer and fewer groups, until
one group per ``BLOCK_ITEMS`` residual bins is left.

Defined results: a null text is an empty document and holds only its end
token; documents longer than a sequence are cut into full pieces after a first
piece that takes the remainder; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import bisect
import itertools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.llm.common import read_texts, written
from txrisk.session import ship_package

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: A bin with at most this many free tokens is final after the first round.
NEARLY_FULL = 4
#: Tokens packed together in a task; bounds its memory whatever the partition's size.
BLOCK_TOKENS = 4_000_000
#: Residual bins packed together in later rounds.
BLOCK_ITEMS = 200_000

#: How the byte-level vocabulary splits text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("bin", T.LongType()), T.StructField("bin_used", T.IntegerType()),
    T.StructField("offset", T.LongType())])

_ENCODERS: dict = {}


def encoder(ranks: bytes):
    """The tokenizer of a rank file's content, built once per worker process."""
    import tiktoken

    key = hash(ranks)
    if key not in _ENCODERS:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _ENCODERS[key] = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)
    return _ENCODERS[key]


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit decreasing: each item's bin and offset, and each bin's fill.

    Bins with equal free space are kept together, so finding the tightest bin
    is a search among at most ``capacity`` levels.
    """
    where, offsets, fill = [0] * len(sizes), [0] * len(sizes), []
    levels: list[int] = []  # free amounts that some open bin has, ascending
    open_bins: dict[int, list[int]] = {}
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        at = bisect.bisect_left(levels, size)
        if at < len(levels):
            free = levels[at]
            target = open_bins[free].pop()
            if not open_bins[free]:
                del open_bins[free], levels[at]
        else:
            free, target = capacity, len(fill)
            fill.append(0)
        where[item], offsets[item] = target, fill[target]
        fill[target] += size
        if left := free - size:
            if left not in open_bins:
                open_bins[left] = []
                bisect.insort(levels, left)
            open_bins[left].append(target)
    return where, offsets, fill


def bin_numbers(stage: int):
    """Numbers for the bins of a task, unique over rounds (``stage``) and tasks."""
    from pyspark import TaskContext

    return itertools.count((stage << 58) + (TaskContext.get().partitionId() << 34))


def _pack_texts(ranks: bytes, capacity: int, block_tokens: int):
    """Tokenise, cut and pack the documents of one task, block by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, numbers = encoder(ranks).encode, bin_numbers(0)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids", pa.list_(pa.int32())), ("bin", pa.int64()),
                            ("bin_used", pa.int32()), ("offset", pa.int64())])
        held, tokens = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            where, offsets, fill = best_fit([p[3] for p in held], capacity)
            names = list(itertools.islice(numbers, len(fill)))
            for first in range(0, len(held), 2000):
                part = held[first:first + 2000]
                bins = where[first:first + 2000]
                yield pa.RecordBatch.from_arrays([
                    *(pa.array([p[k] for p in part], schema.field(k).type) for k in range(5)),
                    pa.array([names[b] for b in bins], pa.int64()),
                    pa.array([fill[b] for b in bins], pa.int32()),
                    pa.array(offsets[first:first + 2000], pa.int64())], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                ids = encode(text, allowed_special="all") if text else []
                ids.append(END_TOKEN)
                end = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    held.append((doc_id, piece, start, end - start, ids[start:end]))
                    start, end, piece = end, end + capacity, piece + 1
                tokens += len(ids)
                if tokens >= block_tokens:
                    yield from packed()
                    held, tokens = [], 0
        if held:
            yield from packed()
    return run


def _pack_bins(capacity: int, block_items: int, stage: int):
    """Pack residual bins best-fit; ``base`` is where a bin's items start in the merged one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, names, sizes = bin_numbers(stage), [], []

        def packed() -> pa.RecordBatch:
            where, offsets, fill = best_fit(sizes, capacity)
            merged = list(itertools.islice(numbers, len(fill)))
            return pa.RecordBatch.from_arrays([
                pa.array(names, pa.int64()), pa.array([merged[b] for b in where], pa.int64()),
                pa.array([fill[b] for b in where], pa.int32()), pa.array(offsets, pa.int64())],
                names=["bin", "merged", "merged_used", "base"])

        for batch in batches:
            names += batch.column(0).to_pylist()
            sizes += batch.column(1).to_pylist()
            if len(names) >= block_items:
                yield packed()
                names, sizes = [], []
        if names:
            yield packed()
    return run


def merge_residuals(bins: DataFrame, capacity: int, nearly_full: int = NEARLY_FULL,
                    block_items: int = BLOCK_ITEMS, fan_in: int = 8) -> DataFrame:
    """Tree-merge underfull bins (bin, bin_used) until few groups are left.

    Returns bin, merged, base: the final bin of each input bin and its place there.
    """
    packed = "bin bigint, merged bigint, merged_used int, base bigint"
    groups = max(1, -(-bins.count() // block_items)) * fan_in
    state = bins.select("bin", F.col("bin").alias("merged"), F.col("bin_used").alias("merged_used"),
                        F.lit(0).cast("long").alias("base"))
    for stage in itertools.count(1):
        open_bins = state.where(F.col("merged_used") < capacity - nearly_full).select(
            F.col("merged").alias("bin"), F.col("merged_used").alias("bin_used")).distinct()
        step = (open_bins.repartition(groups, "bin").mapInArrow(_pack_bins(capacity, block_items, stage), packed)
                .select(F.col("bin").alias("merged"), F.col("merged").alias("next"),
                        F.col("merged_used").alias("next_used"), F.col("base").alias("shift")))
        step = written(step, "packing-round")
        state = written(state.join(step, "merged", "left").select(
            "bin", F.coalesce("next", "merged").alias("merged"),
            F.coalesce("next_used", "merged_used").alias("merged_used"),
            (F.col("base") + F.coalesce("shift", F.lit(0))).alias("base")), "packing-state")
        if groups <= max(1, -(-open_bins.count() // block_items)):
            return state.select("bin", "merged", "base")
        groups = max(1, groups // fan_in)


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence (number of its bin), offset."""
    ship_package(docs.sparkSession)
    pieces = written(docs.select(F.col("doc_id").cast("long"), "text")
                     .mapInArrow(_pack_texts(ranks, capacity, block_tokens), PIECES), "packed-pieces")
    open_bin = F.col("bin_used") < capacity - NEARLY_FULL
    columns = ["doc_id", "piece", "start", "length", "ids"]
    placed = merge_residuals(pieces.where(open_bin).select("bin", "bin_used").distinct(), capacity)
    merged = pieces.where(open_bin).join(placed, "bin").select(
        *columns, F.col("merged").alias("sequence"), (F.col("offset") + F.col("base")).alias("offset"))
    return pieces.where(~open_bin).select(*columns, F.col("bin").alias("sequence"), "offset").unionByName(merged)


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file (under 1 MB); the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ids by the CRC-32 of their little-endian unsigned 32-bit form."""
    import zlib

    for batch in batches:
        ids = batch.column("ids")
        flat, cuts = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        crc = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
        rest = [batch.column(c) for c in ("doc_id", "piece", "start", "length")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(crc, pa.int64()), batch.column("sequence"), batch.column("offset")],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence", "offset"])


def describe_packing(packed: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their tokens."""
    return (packed.mapInArrow(_checksums, "doc_id bigint, piece int, start bigint, length bigint, "
                              "ids_crc32 bigint, sequence bigint, offset bigint")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    F.col("sequence").alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole collection into sequences of 1,024 tokens."""
    return describe_packing(pack_documents(read_texts(spark, data_dir, "doc_id", "text"), read_ranks()))
