"""Web archives: writing pages as WARC records, and reading archives back.

Writing: a page's HTML is the payload of a ``response`` record with an HTTP
header and chunked transfer framing.  Records longer than a segment continue in
``continuation`` records, as the WARC standard has it.  A page whose payload an
earlier page has already stored becomes a ``revisit`` record that refers to it.

Reading: Spark streams each archive to a task line by line, and the task cuts
out records by their declared lengths.  Continuations are grouped by the identifier of the record
they belong to, put in order by segment number and joined; the joined length must
be the declared total.  Then the transfer framing is removed.

Archives are gzip files, which Spark reads whole and in order, of any size.
Spark reads and writes them, so they can be in any store that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.skew import join_per_key

#: Bytes of a record's block in one segment.
SEGMENT_BYTES = 1 << 13
#: Bytes in a chunk of the transfer framing.
CHUNK_BYTES = 1 << 14
#: Payloads below this length are always stored in full.
LEAST_SHARED_BYTES = 100
_URN = "urn:page:"
_BATCH_BYTES = 1 << 24
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, origin_id string, segment int, total_length long, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError(f"chunk at byte {at} does not end where it says")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response, without its header and transfer framing."""
    header, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().partition(b":")[::2] for line in header.split(b"\r\n")[1:])
    return unchunked(body) if b"chunked" in fields.get(b"transfer-encoding", b"") else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record but for its last line end, which the writer adds."""
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n"


def _records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page."""
    name, payload = f"<{_URN}{page['page_id']}>", (page["html"] or "").encode("utf-8", "surrogatepass")
    url = " ".join(page["url"].split()) if page["url"] else None
    common = {"WARC-Record-ID": name, "WARC-Target-URI": url, "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha256:{page['payload_digest']}", "WARC-Payload-Length": len(payload)}
    if page["refers_to"] is not None:
        yield _record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<{_URN}{page['refers_to']}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    block = _HTTP + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **common}, block)
        return
    count = -(-len(block) // segment_bytes)
    for i in range(count):
        fields = {"WARC-Type": "response", **common} if i == 0 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{i + 1}>", "WARC-Segment-Origin-ID": name}
        total = {"WARC-Segment-Total-Length": len(block)} if i == count - 1 else {}
        yield _record({**fields, "WARC-Segment-Number": i + 1, **total}, block[i * segment_bytes:(i + 1) * segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``(page_id, url, html)`` to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least LEAST_SHARED_BYTES the one with the
    smallest id is stored, and the others refer to it.  Null HTML is an empty
    payload.  Page ids are record ids, so they should be unique and not null.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"))
    first = (pages.select("page_id", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).alias("n"))
             .where(F.col("n") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
             .where("_copies > 1").drop("_copies"))
    told = join_per_key(digested, first, "payload_digest", "page_id", "left").select(
        "page_id", "url", "html", "payload_digest", F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                for record in _records(batch.slice(i, 1).to_pylist()[0], segment_bytes):
                    out.append(record)
                    size += len(record)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
                    out, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    (told.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write
     .option("lineSep", "\r\n").option("compression", "gzip").text(path))


def parse_records(lines: Iterator[bytes]) -> Iterator[dict]:
    """Records of an archive given as lines without their CR LF."""
    for line in lines:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:60]!r}")
        fields: dict[str, str] = {}
        for field in lines:
            if not field:
                break
            key, _, value = field.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        parts, size = [], -2
        while size < length:
            part = next(lines, None)
            if part is None:
                raise ValueError(f"record {fields.get('warc-record-id')} ends before its {length} bytes")
            parts.append(part)
            size += len(part) + 2
        block = b"\r\n".join(parts)
        if len(block) != length:
            raise ValueError(f"record {fields.get('warc-record-id')} is longer than its {length} bytes")
        number = lambda key: int(fields[key]) if key in fields else None
        yield {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
               "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
               "payload_digest": fields.get("warc-payload-digest"), "payload_length": number("warc-payload-length"),
               "origin_id": fields.get("warc-segment-origin-id"), "segment": number("warc-segment-number"),
               "total_length": number("warc-segment-total-length"), "block": block}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives in ``path``, continuations on their own."""
    lines = spark.read.option("lineSep", "\r\n").text(path).select(F.col("value").cast("binary"))
    schema = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
                         [f.dataType.simpleString()]) for f in spark.createDataFrame([], RECORD).schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for record in parse_records(line.as_py() for batch in batches for line in batch.column(0)):
            out.append(record)
            size += len(record["block"])
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    return lines.mapInArrow(run, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Join each segmented record into one; whole records pass as they are.

    A record whose segments are incomplete or don't add up to the declared total
    gets a null ``block``.  Continuations whose first segment is missing are
    left out.
    """
    whole = records.where("segment is null")
    parts = (records.where("segment is not null").withColumn("_origin", F.coalesce("origin_id", "record_id"))
             .groupBy("_origin").agg(
                 F.min_by(F.struct(*[c for c in records.columns if c not in ("block", "total_length")]), "segment").alias("first"),
                 F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
                 F.max("total_length").alias("total")))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = (parts.where("first.segment = 1").withColumn("joined", block)
              .select("first.*", F.col("total").alias("total_length"),
                      F.when((F.octet_length("joined") == F.col("total")) & (F.size("parts") == F.element_at("parts", -1)["segment"]),
                             F.col("joined")).alias("block")))
    return whole.unionByName(joined)


def read_payloads(records: DataFrame) -> DataFrame:
    """Add ``payload`` to whole records: the HTTP payload of responses, else null."""
    schema = records.drop("payload").withColumn("payload", F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [http_payload(b.as_py()) if t.as_py() == "response" and b.is_valid else None
                        for t, b in zip(batch.column("record_type"), batch.column("block"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(payloads, pa.binary())], names=schema.names)

    return records.drop("payload").mapInArrow(run, schema)


def page_of(record_id: str):
    """The page id in the column ``record_id``."""
    return F.regexp_extract(F.col(record_id), f"^<{_URN}(-?\\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page: length and digest of its payload, and whether it is stored or refers to another page."""
    read = read_payloads(reassemble(read_records(spark, path)))
    stored = F.col("record_type") == "response"
    return read.select(
        page_of("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page_of("refers_to").alias("refers_to"))
