"""Remove repeated passages, found by content-defined chunks.

A gear rolling hash over each text's bytes sets the chunk borders, so borders
move with the text and an insertion changes only the chunks around it. Chunks
are looked up by digest; the first occurrence, by document and position, stays.
Neighbouring chunks that also stand side by side at one earlier place make a
run, and a run grows on both sides, character by character, as far as the text
there equals the text next to the earlier place. It goes if it has ``MIN_RUN``
characters or more by then. So whatever is cut lies in a passage that stands as
a whole at an earlier place, which spares short common lines, also several in a
row. Two chunks that only share a digest do no harm: the text around them differs.

Every passage of ``MIN_RUN`` characters holds a chunk whose borders depend on
that passage alone, so its copies have that chunk too. A passage stays only if
each of its chunks also stands, in other surroundings, before the passage's
first place. Where an earlier copy is shorter than a later one, only what all
have in common is sure to go.

Defined results: a null text stays null, an empty one empty; texts without a
repeated passage are returned unchanged; positions count characters; texts
without an id come after all others; different texts that share an id are
told apart and ordered by a hash; of repeated rows, the same text under the
same id, none is earlier than the other, so what they share stays unless an
earlier document has it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts, written
from txrisk.session import ship_package

MIN_RUN = 120
#: Any so many positions in a row hold a chunk border.
SPAN = 50
#: Bytes that the gear state depends on.
GEAR_BYTES = 16
#: Texts without an id are told apart by numbers from here on.
NO_ID = 1 << 62
#: One random 16-bit number a byte value, the same in every task.
GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256).astype(np.uint16)
#: Rows that a task hands to Spark at once.
BATCH_ROWS = 200_000


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear state after every byte: h = (h << 1) + GEAR[byte], in 16 bits.

    The state holds the last 16 bytes only, so it is built for all positions at
    once from windows of 1, 2, 4, 8 and 16 bytes.
    """
    state = GEAR[data]
    for width in (1, 2, 4, 8):
        longer = state.copy()
        longer[width:] += state[:-width] << np.uint16(width)
        state = longer
    return state


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def chunk_ends(data: np.ndarray) -> list[int]:
    """End offsets of a text's chunks; no character is cut.

    A chunk begins where the gear state is the least of some ``SPAN`` in a row.
    """
    state = gear_hash(data)[GEAR_BYTES - 1:]
    if len(state) < SPAN:
        return [len(data)]
    least = np.zeros(len(state) + SPAN - 1, dtype=state.dtype)
    least[SPAN - 1:-SPAN + 1] = _sliding(np.minimum, state, SPAN)
    cuts = np.flatnonzero(state == _sliding(np.maximum, least, SPAN))
    inside = (data & 0xC0) == 0x80
    if inside.any():
        inside = np.append(inside, False)
        for _ in range(3):
            cuts += inside[cuts]
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
    ends = cuts.tolist()
    return [*(ends if ends[0] else ends[1:]), len(data)]


def split_chunks(raw: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every chunk of a text.

    One character or a short pattern over and over has a border at each
    repetition; these are joined to chunks of at most ``SPAN`` bytes.
    """
    start, last, a = 0, b"", 0
    for b in chunk_ends(np.frombuffer(raw, dtype=np.uint8)):
        piece = raw[a:b]
        if piece != last or b - start > SPAN:
            if a:
                yield start, a
            start, last = a, piece
        a = b
    yield start, a


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and place, in characters, of every chunk.

    A digest covers the bytes behind the chunk as well that set its end.
    """
    from xxhash import xxh3_64_intdigest

    def packed() -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*parts)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "version", "digest", "start", "length"])

    parts, rows = [], 0
    for batch in batches:
        for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            raw = text.as_py().encode()
            places = list(split_chunks(raw))
            digests = np.array([xxh3_64_intdigest(raw[a:b + GEAR_BYTES]) for a, b in places], dtype=np.uint64).view(np.int64)
            characters = np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80, dtype=np.int32)
            ends = characters[np.array([b for _, b in places]) - 1]
            starts = np.append(np.int32(0), ends[:-1])
            parts.append((np.full(len(places), doc_id, np.int64), np.full(len(places), version, np.int64), digests, starts, ends - starts))
            rows += len(places)
            if rows > BATCH_ROWS:
                yield packed()
                parts, rows = [], 0
    if parts:
        yield packed()


def _place() -> list[Column]:
    """A text's place in the order of documents: its id, or a number past all ids, and a hash."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND(NO_ID - 1) + NO_ID), F.xxhash64("text")]


def _beyond(text: str, at: int, ends: bool) -> str:
    """The ``MIN_RUN`` characters next to the end or the start of a run, the nearest first."""
    return text[at:at + MIN_RUN] if ends else text[max(at - MIN_RUN, 0):at][::-1]


def _first_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands next to the wanted positions of each text."""
    names = ["first_id", "first_version", "ends", "first_at", "beyond"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.string()]

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows: list[tuple] = []
    for batch in batches:
        for doc_id, version, text, wanted in zip(*(column.to_pylist() for column in batch.columns)):
            rows += [(doc_id, version, w["ends"], w["first_at"], _beyond(text, w["first_at"], w["ends"])) for w in wanted]
            if len(rows) > BATCH_ROWS:
                yield packed()
                rows = []
    if rows:
        yield packed()


def repeated_runs(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """(doc_id, version, edges): where each document's runs of repeated chunks start and end.

    ``edges`` holds two entries a run, in the order of the text: (run, ends, at,
    first_id, first_version, shift, beyond). ``beyond`` is the text that follows
    at the earlier place, outwards from the run, and ``shift`` the distance to
    that place. ``doc_id`` and ``version`` are the document's place in the order.
    """
    ship_package(docs.sparkSession)
    doc_id, version = _place()
    texts = docs.select(doc_id.alias("doc_id"), version.alias("version"), "text").where(F.length("text") >= min_run)
    # Both uses cut the texts anew: a table of all chunks would take about as much room as the texts do.
    chunks = texts.mapInArrow(_chunks, "doc_id bigint, version bigint, digest bigint, start int, length int")
    place = F.struct("doc_id", "version", "start")
    # Written, so that Spark can split the copies of a very common chunk in the join.
    firsts = written(chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                     .where("copies > 1").drop("copies"), "first-chunks")
    later = chunks.join(firsts, "digest").where(place > F.col("first")).select(
        "doc_id", "version", "start", (F.col("start") + F.col("length")).alias("end"), F.col("first.doc_id").alias("first_id"),
        F.col("first.version").alias("first_version"), (F.col("start") - F.col("first.start")).alias("shift"))
    in_order = Window.partitionBy("doc_id", "version").orderBy("start")
    before = lambda name: F.lag(name).over(in_order)
    source = ["first_id", "first_version", "shift"]
    follows = (before("end") == F.col("start")) & (before("first_id") == F.col("first_id")) & (
        before("first_version") == F.col("first_version")) & (before("shift") == F.col("shift"))
    same = before("start") == F.col("start")  # of a repeated row
    runs = (later.withColumn("begins", F.when(same | follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(in_order))
            .groupBy("doc_id", "version", "run", *source).agg(F.min("start").alias("start"), F.max("end").alias("end")))

    def edge(side: str) -> Column:
        return F.struct(F.lit(side == "end").alias("ends"), F.col(side).alias("at"), (F.col(side) - F.col("shift")).alias("first_at"))

    edges = written(runs.select("doc_id", "version", "run", *source, F.inline(F.array(edge("start"), edge("end")))), "repeat-edges")
    wanted = edges.groupBy("first_id", "first_version").agg(F.collect_set(F.struct("ends", "first_at")).alias("wanted"))
    beyond = (texts.withColumnsRenamed({"doc_id": "first_id", "version": "first_version"})
              .join(wanted, ["first_id", "first_version"])
              .mapInArrow(_first_surroundings, "first_id bigint, first_version bigint, ends boolean, first_at int, beyond string"))
    found = edges.join(beyond, ["first_id", "first_version", "ends", "first_at"])
    return found.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set(F.struct("run", "ends", "at", *source, "beyond"))).alias("edges"))


def _united(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or touch, as one."""
    done: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if done and start <= done[-1][1]:
            done[-1] = done[-1][0], max(end, done[-1][1])
        else:
            done.append((start, end))
    return done


def repeated_spans(text: str, edges: list[dict], min_run: int) -> list[tuple[int, int]]:
    """The passages of ``min_run`` characters or more that runs grow to."""
    def grown(edge: dict) -> int:
        shared = len(commonprefix([edge["beyond"], _beyond(text, edge["at"], edge["ends"])]))
        return edge["at"] + (shared if edge["ends"] else -shared)

    by_place = defaultdict(list)  # runs with the same earlier place may meet when grown
    for head, tail in zip(edges[::2], edges[1::2]):
        by_place[head["first_id"], head["first_version"], head["shift"]].append((grown(head), grown(tail)))
    return _united((start, end) for runs in by_place.values() for start, end in _united(runs) if end - start >= min_run)


def _cut(min_run: int):
    """Column function of (text, edges): the spans that go and the text without them; null if nothing goes."""
    @F.arrow_udf("struct<text: string, spans: array<struct<start: int, end: int>>>")
    def cut(texts: pa.Array, edges: pa.Array) -> pa.Array:
        done: list[dict | None] = []
        for text, found in zip(texts, edges):
            spans = repeated_spans(text.as_py(), found.as_py(), min_run) if found.is_valid else []
            if not spans:
                done.append(None)
                continue
            whole, borders = text.as_py(), [0, *(at for span in spans for at in span), None]
            done.append({"text": "".join(whole[a:b] for a, b in zip(borders[::2], borders[1::2])),
                         "spans": [{"start": start, "end": end} for start, end in spans]})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(done, pa.struct([("text", pa.string()), ("spans", pa.list_(span))]))
    return cut


def remove_repeats(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and a column ``removed_spans`` (null: none).

    Below ``MIN_RUN``, ``min_run`` finds passages only where they hold a whole chunk.
    """
    runs = repeated_runs(docs, min_run).toDF("__id", "__version", "__edges")
    doc_id, version = _place()
    others = [c for c in docs.columns if c not in ("text", "removed_spans")]
    text = F.when(F.col("__edges").isNotNull(), F.col("text"))  # other texts need not go to Python
    cut = (docs.join(runs, (doc_id == F.col("__id")) & (version == F.col("__version")), "left")
           .select(*others, "text", _cut(min_run)(text, "__edges").alias("__cut")))
    return cut.select(*others, F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.col("__cut.text")).alias("text"),
                      F.col("__cut.spans").alias("removed_spans"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    found = remove_repeats(read_texts(spark, data_dir, "doc_id", "text"))
    removed = F.coalesce(F.aggregate("removed_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]), F.lit(0))
    return found.select("doc_id", removed.cast("long").alias("removed_chars"), "removed_spans", "text")
