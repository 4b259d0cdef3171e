"""Write and read web archives of Zstandard-compressed WARC records.

An archive starts with a skippable frame that holds the dictionary of all
later frames; then comes one frame for each record.  Spark's own writers and
readers move the files, so archives can lie in any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.corpus import read
from shopsight.plans.tables import run_folder

FRAME = (0xFD2FB528).to_bytes(4, "little")
DICTIONARY = (0x184D2A5D).to_bytes(4, "little")  # the skippable frame that holds a dictionary
# An empty skippable frame.  Spark's text writer puts it after every record; readers skip it.
FILLER = (0x184D2A50).to_bytes(4, "little") + bytes(4)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id string, record_type string, refers_to string, url string, payload_bytes bigint, "
           "payload_digest string, payload binary")


def train_dictionary(pages: DataFrame, max_pages: int = 500, max_chars: int = 20_000) -> bytes:
    """A compression dictionary from the beginnings of at most ``max_pages`` pages.

    Empty if there is too little text to learn from.
    """
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    samples = [r.part.encode() for r in pages.where("html is not null")
               .join(F.broadcast(chosen), "page_id", "left_semi")
               .select(F.substring("html", 1, max_chars).alias("part")).limit(max_pages).collect()]
    try:
        return zstandard.train_dictionary(16_384, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record of an HTTP response, or a revisit that leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {re.sub('[\0-\x20]', '', url or 'about:blank')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id is a response and the others refer to it.  A null html
    is an empty payload; rows that share the largest page_id are all responses.
    """
    learnt = train_dictionary(pages)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Partial sums make one row per task of a payload that very many pages share.
    first = (pages.select("page_id", F.sha1(payload).alias("digest")).groupBy("digest")
             .agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest",
        F.when((F.octet_length("payload") >= min_bytes) & (F.col("first") != F.col("page_id")),
               F.col("first").cast("string")).alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(learnt) if learnt else None)
        lead = [DICTIONARY + len(learnt).to_bytes(4, "little") + learnt]
        for batch in batches:
            found = lead + [
                pack.compress(record(page or "null", url, body,
                                     base64.b32encode(bytes.fromhex(digest)).decode(), refers))
                for page, url, body, digest, refers in zip(*(c.to_pylist() for c in batch.columns))]
            lead = []
            yield pa.record_batch([pa.array(found, pa.binary())], names=["frame"])

    rows.mapInArrow(frames, "frame binary").select(F.expr("cast(frame as string)")).write.option(
        "lineSep", FILLER.decode()).text(folder)


def frames_of(archive: memoryview) -> Iterator[tuple[bytes, memoryview]]:
    """Kind (the first four bytes) and content of every frame: the whole frame
    if compressed, or what a skippable frame holds."""
    at = 0
    while at < len(archive):
        kind = bytes(archive[at:at + 4])
        if kind == FRAME:
            view = archive[at:at + 18]
            end = at + zstandard.frame_header_size(view)
            last = False
            while not last:
                if end + 3 > len(archive):
                    raise ValueError(f"the frame at byte {at} is cut off")
                block = int.from_bytes(archive[end:end + 3], "little")
                last = bool(block & 1)
                end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
            end += 4 * zstandard.get_frame_parameters(view).has_checksum
            content = archive[at:end]
        elif 0x184D2A50 <= int.from_bytes(kind, "little") <= 0x184D2A5F:
            end = at + 8 + int.from_bytes(archive[at + 4:at + 8], "little")
            content = archive[at + 8:end]
        else:
            raise ValueError(f"no frame begins at byte {at}")
        if end > len(archive):
            raise ValueError(f"the frame at byte {at} is cut off")
        yield kind, content
        at = end


def headers(part: bytes) -> tuple[bytes, dict[str, str]]:
    """First line and named fields of a header block."""
    first, *lines = part.split(b"\r\n")
    return first, {k.decode().lower(): v.strip().decode() for k, _, v in
                   (line.partition(b":") for line in lines)}


def parse_record(data: bytes) -> tuple:
    """The fields in ``RECORDS`` of one record; raises ValueError if its headers,
    lengths or digest don't agree with its content."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, of = headers(head)
    size = int(of.get("content-length", -1))
    if not version.startswith(b"WARC/1.") or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"bad record {of.get('warc-record-id')}: {version!r}, {size} bytes stated, "
                         f"{len(rest) - 4} found")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(headers(http)[1]["content-length"])
    digest = of["warc-payload-digest"].removeprefix("sha1:")
    page = of["warc-record-id"].removeprefix("<urn:page:").removesuffix(">")
    if of["warc-type"] == "response" and (len(payload) != length or base64.b32encode(
            hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of page {page} doesn't have the stated length and digest")
    refers = of.get("warc-refers-to")
    return (None if page == "null" else page, of["warc-type"],
            refers and refers.removeprefix("<urn:page:").removesuffix(">"),
            of["warc-target-uri"], length, digest, payload)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, with the columns in ``RECORDS``.

    payload_bytes and payload_digest are those of the full payload, also for a
    revisit, whose ``payload`` is empty; without ``payloads`` it is null.
    Damaged archives and records raise ValueError.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                unpack, found, size = zstandard.ZstdDecompressor(), [], 0
                for kind, content in frames_of(memoryview(archive.as_buffer())):
                    if kind == DICTIONARY and len(content):
                        unpack = zstandard.ZstdDecompressor(
                            dict_data=zstandard.ZstdCompressionDict(bytes(content)))
                    elif kind == FRAME:
                        fields = parse_record(unpack.decompress(content))
                        found.append(fields if payloads else (*fields[:-1], None))
                        size += len(fields[-1])
                    if size > 16_000_000 or len(found) == 10_000:
                        yield packed(found)
                        found, size = [], 0
                yield packed(found)

    def packed(found: list[tuple]) -> pa.RecordBatch:
        kinds = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        columns = zip(*found) if found else [[]] * len(kinds)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("content").mapInArrow(records, RECORDS))


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then report every record as read back from the archives."""
    pages = read(spark, source_dir, "pages")
    folder = run_folder(spark, "archives")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder, payloads=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind))
