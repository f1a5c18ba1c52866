"""Web pages as WARC archives, read back through an index.

Spark's text writer writes each part of the table as one archive, a plain
WARC/1.1 file, so that pages need not move between tasks, archives can go
wherever Spark writes, and a lost task is repeated whole. Every archive is then
gone through once for its index: offset, length, address and digest of each
record. A reader picks rows of the index and gets their records by byte-range
reads; ranges that lie close together are read at once. Index and reads use
Arrow's file systems on the executors.

Equal payloads of at least ``REVISIT_BYTES`` are stored once, with the page of
the smallest id; the others become revisit records that refer to it.

Defined results: a null payload is empty; a null address becomes
``about:blank``, and a line break in an address, which would end the header,
``%0A``; rows that repeat an id are written each; no pages give no records.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import written
from starload.sources.warehouse import scratch_dir

REVISIT_BYTES = 100
#: Records further apart than this are read by separate requests.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _with_digest(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    body = F.coalesce(F.col(html).cast("string"), F.lit(""))
    return pages.select(
        F.col(key).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("about:blank")), r"[\r\n]+", "%0A").alias("url"),
        F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("bytes"), body.alias("body"))


def _header(date: str) -> Column:
    """A record up to its payload, with the blank line that ends the header."""
    refers = F.col("refers_to").isNotNull()
    block = F.when(refers, 0).otherwise(F.col("bytes") + len(HTTP))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(refers, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
        F.when(refers, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"),
                                F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block.cast("string"),
        F.lit("\r\n\r\n"), F.when(refers, "").otherwise(HTTP))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = DATE) -> DataFrame:
    """Write the archives under ``folder`` and return their index: ``path``,
    ``offset``, ``length``, ``url``, ``digest``, ``id`` and ``refers_to``."""
    rows = _with_digest(pages, key, url, html)
    originals = written(rows.where((F.col("bytes") >= REVISIT_BYTES) & F.col("id").isNotNull())
                        .groupBy("digest").agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select(F.col("digest").alias("of"), "original"), "warc-originals")
    refers_to = F.when(F.col("id") != F.col("original"), F.col("original"))
    linked = rows.join(originals, F.col("digest") == F.col("of"), "left").withColumn("refers_to", refers_to)
    payload = F.when(F.col("refers_to").isNull(), F.col("body")).otherwise("")
    # The writer ends each row with a line feed, the last byte of a record.
    linked.select(F.concat(_header(date), payload, F.lit("\r\n\r")).alias("value")).write.text(folder)
    return written(_indexed(pages.sparkSession, folder, pages.schema[key].dataType.simpleString()), "warc-index")


def _indexed(spark: SparkSession, folder: str, id_type: str) -> DataFrame:
    """One row for each record of the archives in ``folder``."""
    names = ["path", "offset", "length", "url", "digest", "id", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            with io.BufferedReader(system.open_input_stream(name), 1 << 20) as archive:
                records, offset = [], 0
                while line := archive.readline():
                    length, fields = len(line), {}
                    while (line := archive.readline()) != b"\r\n":
                        length += len(line)
                        field, _, value = line.decode().rstrip("\r\n").partition(": ")
                        fields[field] = value
                    block = int(fields["Content-Length"]) + 4
                    archive.read(block)
                    length += 2 + block
                    records.append((path, offset, length, fields["WARC-Target-URI"], _bare(fields["WARC-Payload-Digest"], "sha256:"),
                                    _bare(fields["WARC-Record-ID"], "<urn:page:"), _bare(fields.get("WARC-Refers-To"), "<urn:page:")))
                    offset += length
                if records:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), [
                        pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4])], names)

    archives = spark.createDataFrame([(p,) for p in spark.read.text(folder).inputFiles()], "path string")
    return archives.mapInArrow(read, "path string, offset long, length long, url string, digest string, id string, refers_to string"
                               ).withColumns({c: F.col(c).cast(id_type) for c in ("id", "refers_to")})


def _bare(value: str | None, prefix: str) -> str | None:
    """A header's value without its prefix and closing bracket; None if nothing is left."""
    return value.removeprefix(prefix).removesuffix(">") or None if value else None


def _parsed(record: memoryview) -> dict:
    end = bytes(record[:64 << 10]).find(b"\r\n\r\n")
    if end < 0:  # a very long address
        end = bytes(record).find(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in bytes(record[:end]).decode("utf-8", "replace").split("\r\n")[1:])
    block = record[end + 4:end + 4 + int(fields["Content-Length"])]
    ident = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    out = {"id": ident("WARC-Record-ID") or None, "record_type": fields["WARC-Type"], "refers_to": ident("WARC-Refers-To")}
    if out["record_type"] == "revisit":
        return out | {"payload": None, "payload_bytes": int(fields["X-Payload-Length"]),
                      "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
    payload = block[len(HTTP):]
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha256(payload).hexdigest()}


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the given index rows: ``id``, ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and, if asked for,
    ``payload`` (null for revisits). Length and digest of a response come from
    the bytes read, those of a revisit from its header."""
    kinds = {"id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string()} | ({"payload": pa.binary()} if payloads else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        opened, source = None, None
        for batch in batches:
            wanted = list(zip(*(c.to_pylist() for c in batch.columns)))
            i = 0
            while i < len(wanted):
                path, begin, length = wanted[i]
                end, j = begin + length, i + 1
                while (j < len(wanted) and wanted[j][0] == path and wanted[j][1] - end <= GAP_BYTES
                       and wanted[j][1] + wanted[j][2] - begin <= READ_BYTES):
                    end = wanted[j][1] + wanted[j][2]
                    j += 1
                if path != opened:
                    system, name = fs.FileSystem.from_uri(path)
                    opened, source = path, system.open_input_file(name)
                part = memoryview(source.read_at(end - begin, begin))
                records = [_parsed(part[o - begin:o - begin + n]) for _, o, n in wanted[i:j]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in records], t) for k, t in kinds.items()], list(kinds))
                i = j

    schema = "id string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    return (index.select("path", "offset", "length")
            .repartition("path", F.floor(F.col("offset") / (4 * READ_BYTES))).sortWithinPartitions("path", "offset")
            .mapInArrow(read, schema + ", payload binary" * payloads))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives that only this session needs."""
    return scratch_dir(pages.sparkSession, "warc")
