"""Web archives (WARC 1.1): writing pages as records and reading records back.

Each record is a gzip member of its own, so a reader can go through an archive record by
record and pick it up again behind a damaged one. A page whose payload another page has
too is stored once, as the response with the smallest id; the others become revisit
records, which hold the headers alone and refer to it.

Archives are written by Spark's text writer and read by its binary file reader, so they
can lie wherever Spark can write, and lost tasks leave nothing behind. The writer ends
every row with a separator. That is the zero byte with which a gzip member of less than
16 MB ends anyway; to larger ones an empty member is added, which ends with it too.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.words import slices
from quotebook.plans.workspace import run_folder

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
#: Payloads with more copies than this are matched without a shuffle.
MANY_COPIES = 1_000_000
#: Revisits that take no more than this are sent to all tasks, so that payloads needn't move to meet them.
BROADCAST_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
_GZIP = 31
_MEMBER_START = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20


class Record(NamedTuple):
    """One record; problem says why it can't be trusted, if so."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    problem: str | None


def _compress(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=_GZIP)
    return packer.compress(data) + packer.flush()


def _header_value(text: str) -> str:
    """Text for a header line: characters that would end the line are percent-encoded."""
    return text.replace("\r", "%0D").replace("\n", "%0A")


def _header_lines(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def encode_record(page: str, uri: str, payload: bytes, payload_sha256: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with refers_to a revisit, which leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{_header_value(page)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_value(uri)}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{payload_sha256}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{ID_PREFIX}{_header_value(refers_to)}>"]
    return _compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _inflate(archive: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at start, read piece by piece, and where the next one begins."""
    packer, out, at = zlib.decompressobj(_GZIP), [], start
    while not packer.eof:
        piece = archive[at : at + _READ_BYTES]
        if not len(piece):
            raise ValueError("truncated member")
        out.append(packer.decompress(piece))
        at += len(piece)
    return b"".join(out), at - len(packer.unused_data)


def _parse_record(data: bytes) -> Record:
    """A record from its bytes, framed by its Content-Length and checked against its digests."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    headers = _header_lines(head)
    length = headers.get("content-length", "")
    if not head.startswith(b"WARC/") or not gap or not length.isdecimal():
        raise ValueError("no record header")
    block, problem = rest[: int(length)], None
    if rest[int(length) :] != b"\r\n\r\n":
        problem = "wrong length"
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _header_lines(http_head)
    checks = [("warc-block-digest", block)]
    if headers.get("warc-type") != "revisit":
        checks.append(("warc-payload-digest", payload))
    for name, content in checks:
        method, _, digest = headers.get(name, "").partition(":")
        if method == "sha256" and hashlib.sha256(content).hexdigest() != digest:
            problem = problem or "wrong digest"
    return Record(headers, http, payload, problem)


def read_records(archive: bytes) -> Iterator[Record]:
    """The records of one archive in order.

    Damage gives a record without headers that names the problem; reading goes on at the
    next gzip member.
    """
    view, at = memoryview(archive), 0
    while at < len(archive):
        try:
            data, after = _inflate(view, at)
            if data:
                yield _parse_record(data)
        except (zlib.error, ValueError) as error:
            yield Record({}, {}, b"", str(error))
            after = archive.find(_MEMBER_START, at + 1)
            if after < 0:
                return
        at = after


def _first_copies(payloads: DataFrame, least_bytes: int, many: int) -> DataFrame:
    """id, sha256 and refers_to of pages whose payload a page with a smaller id has too."""
    shared = payloads.where(F.col("size") >= least_bytes)
    groups = shared.groupBy("sha256").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").checkpoint()
    # each of these stands for many pages, so they are few enough to send everywhere
    frequent = F.broadcast(groups.where(F.col("n") > many))
    rare = groups.where(F.col("n") <= many)
    found = shared.join(frequent, "sha256").unionByName(shared.join(frequent, "sha256", "left_anti").join(rare, "sha256"))
    return found.where("not id <=> refers_to").select("id", "sha256", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    uri_column: str = "url",
    payload_column: str = "html",
    least_shared_bytes: int = LEAST_SHARED_BYTES,
    many_copies: int = MANY_COPIES,
    broadcast_bytes: int = BROADCAST_BYTES,
    date: dt.datetime | None = None,
) -> None:
    """Write one record for each page to gzipped archives of about 64 MB in a new folder.

    Payloads are the UTF-8 of a text column or a binary column. NULL payloads are empty, NULL
    ids and addresses are written as empty ones. Of equal payloads of at least
    least_shared_bytes, all rows with the smallest id are responses, the others revisits.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(uri_column).cast("string").alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("sha256"),
    )
    sizes = rows.select("id", "sha256", F.octet_length("payload").alias("size")).checkpoint()
    copies = _first_copies(sizes, least_shared_bytes, many_copies).select(
        F.col("id").alias("copy"), F.col("sha256").alias("copy_sha256"), F.col("refers_to").cast("string")
    ).checkpoint()
    row_bytes = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in copies.columns)
    if (copies.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0) <= broadcast_bytes:
        copies = F.broadcast(copies)
    same = F.col("id").eqNullSafe(F.col("copy")) & (F.col("sha256") == F.col("copy_sha256"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = _compress(b"")
        for batch in batches:
            for part in slices(batch, "payload"):
                members = [
                    encode_record(page or "", uri or "", body, digest, first, stamp)
                    for page, uri, body, digest, first in zip(*(c.to_pylist() for c in part.columns))
                ]
                members = [m if m[-1] == 0 else m + empty for m in members]
                yield pa.record_batch({"member": pa.array([m[:-1] for m in members], pa.binary())})

    members = (
        rows.join(copies, same, "left")
        .select(F.col("id").cast("string"), "uri", "payload", "sha256", "refers_to")
        .mapInArrow(pack, "member binary")
    )
    members.hint("rebalance").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in a folder.

    Returns record_type, record_id, target_uri, payload_bytes and payload_digest (both of the
    whole payload, also for revisits), refers_to, problem (NULL for sound records) and, unless
    with_payload is false, payload. A damaged record has nothing but its problem. Each archive
    is held by one task, so archives should stay well below 2 GB.
    """
    names = ["record_type", "record_id", "target_uri", "payload_bytes", "payload_digest", "refers_to", "problem"]
    schema = pa.schema(
        [(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in names]
        + [("payload", pa.binary())] * with_payload
    )

    def row(record: Record) -> tuple:
        get = record.headers.get
        size = len(record.payload)
        if get("warc-type") == "revisit":
            size = int(record.http_headers.get("content-length", 0))
        refers_to = get("warc-refers-to")
        fields = (
            get("warc-type"), (get("warc-record-id") or "").strip("<>") or None, get("warc-target-uri"),
            size if record.headers else None, (get("warc-payload-digest") or "").partition(":")[2] or None,
            refers_to and refers_to.strip("<>"), record.problem,
        )
        return fields + (record.payload,) * with_payload

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for archive in batch.column("content"):
                for record in read_records(archive.as_buffer().to_pybytes()):
                    rows.append(row(record))
                    held += len(record.payload) + 200
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        yield batch_of(rows)

    types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select("content")
        .mapInArrow(read, ", ".join(f"{f.name} {types[f.type]}" for f in schema))
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read them back and return what each record says about its page."""
    folder = run_folder(spark, "web-archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    records = read_archives(spark, folder, with_payload=False)

    def page(column: str):
        return F.substring(column, len(ID_PREFIX) + 1, 20).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "problem",
    )
