"""Write web pages as sharded WARC archives, and read them back.

Records are range-partitioned by page id at boundaries that depend only on the
ids, sorted, and written as gzip members. A task starts a new file when the
current one reaches ``file_bytes`` compressed. Files are written under
temporary names; the tasks' reports become a manifest, the files that it names
are moved into place, and a last write publishes it. Files of lost or repeated
tasks are in no manifest and are never read.

Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
the largest id is a response record and the others are revisits of it.

Defined results: a null payload is empty and a null url is written as
``about:blank``; line ends in urls are percent-encoded; repeated rows with one
page id are written as often as they occur.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import written
from txrisk.session import job_folder, ship_package
from txrisk.sources.tables import table_path

FILE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 1000
#: Ids sampled per shard to find range boundaries (those with the smallest hashes).
SAMPLE_PER_SHARD = 50
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, part int, temporary string, file string, records bigint, bytes bigint, sha1 string"
RECORDS = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI or plain local path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def find_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, payload_digest, refers_to) of the pages whose payload a page with a larger id has."""
    sized = records.where(F.octet_length("payload") >= min_bytes).select("page_id", "payload_digest")
    latest = (sized.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    return sized.join(latest, "payload_digest").where("page_id < refers_to").distinct()


def boundaries(pages: DataFrame, shards: int) -> list[int]:
    """Even cuts of the id range, from the ids with the smallest hashes.

    That sample is the same however the table is partitioned, and holds at most
    ``SAMPLE_PER_SHARD`` ids a shard.
    """
    sample = [r[0] for r in pages.select("page_id").where("page_id is not null").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(shards * SAMPLE_PER_SHARD).collect()]
    sample.sort()
    return [sample[len(sample) * k // shards] for k in range(1, shards)] if sample else []


def render(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record with fresh headers and digests, as a gzip member."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    base32 = lambda sha1: base64.b32encode(sha1).decode()
    target = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if pd.isna(page_id) else int(page_id)}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{base32(bytes.fromhex(digest))}",
             f"WARC-Block-Digest: sha1:{base32(hashlib.sha1(block).digest())}"]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{int(refers_to)}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    body = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(body) + member.flush()


def _write_shards(folder: str, file_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        store, root = open_folder(folder)
        attempt, current, out, about = uuid.uuid4().hex, None, None, None
        done: list[tuple] = []

        def close() -> None:
            nonlocal out
            if out is not None:
                out.close()
                done.append((shard, part, name, f"pages-{shard:05d}-{part:05d}.warc.gz", records, size, sha1.hexdigest()))
                out = None

        refers: dict[str, int] = {}
        for batch in batches:
            for shard_id, page_id, is_page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id != about:
                    refers, about = {}, page_id
                if not is_page:  # stands before the page that it is about
                    refers[digest] = refers_to
                    continue
                row = (shard_id, page_id, url, payload, digest, refers.get(digest))
                if row[0] != current:
                    close()
                    current, part = row[0], -1
                if out is None:
                    shard, part, records, size, sha1 = current, part + 1, 0, 0, hashlib.sha1()
                    name = f"_temporary/{attempt}-{shard:05d}-{part:05d}"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = render(*row[1:], date)
                out.write(member)
                sha1.update(member)
                records, size = records + 1, size + len(member)
                if size >= file_bytes:
                    close()
        close()
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done), (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                names=["shard", "part", "temporary", "file", "records", "bytes", "sha1"])
    return run


def _move_into_place(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                done = store.get_file_info(f"{root}/{row['file']}").type == fs.FileType.File
                if not done:  # a repeated task finds its file in place
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['file']}")
            yield batch
    return run


def write_archives(pages: DataFrame, folder: str, shards: int, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to a new ``folder``; returns its manifest."""
    ship_package(pages.sparkSession)
    store, root = open_folder(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    cuts = np.array(boundaries(pages, shards), dtype="int64")

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-1 << 62).astype("int64"), side="right")).astype("int32")

    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads = pages.select(F.col("page_id").cast("long"), F.lit(True).alias("is_page"), "url", html.alias("payload"),
                            F.sha1(html).alias("payload_digest"))
    # revisits travel as short rows of their own, so payloads are shuffled once
    revisits = find_revisits(payloads).withColumn("is_page", F.lit(False))
    records = (payloads.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard_of("page_id"))
               .repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "is_page", "url", "payload_digest")
               .select("shard", "page_id", "is_page", "url", "payload", "payload_digest", "refers_to"))
    reports = written(records.mapInArrow(_write_shards(folder, file_bytes, date), MANIFEST), "warc-reports")
    reports.repartition(shards, "file").mapInArrow(_move_into_place(folder), MANIFEST) \
        .write.parquet(f"{folder}/_manifest")
    return pages.sparkSession.read.parquet(f"{folder}/_manifest")


def parse(record: bytes) -> tuple:
    """(page_id, url, type, payload digest in hex, payload bytes, refers_to, payload) of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = lambda name: int(x) if (x := fields[name][len(RECORD_ID) + 1:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2])
    if not revisit and (hashlib.sha1(payload).digest() != digest or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], digest.hex(), size,
            page("WARC-Refers-To") if revisit else None, None if revisit else payload)


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]

        def members(path: str) -> Iterator[bytes]:
            with store.open_input_stream(path, compression=None) as source:
                inflate, parts = zlib.decompressobj(31), []
                while data := source.read(1 << 20):
                    while data:
                        parts.append(inflate.decompress(data))
                        data = inflate.unused_data
                        if inflate.eof:
                            yield b"".join(parts)
                            inflate, parts = zlib.decompressobj(31), []

        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                for record in members(f"{root}/{name}"):
                    rows.append(parse(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a published folder, each checked against its digest."""
    files = spark.read.parquet(f"{folder}/_manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(_read_files(folder), RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    folder = job_folder(spark, "warc")
    write_archives(pages, folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
