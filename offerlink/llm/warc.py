"""Write and read WARC 1.1 archives through a record index.

Writing archives, or scanning existing ones once, produces an index with the file, offset, length,
URL and digest of every record. Readers filter that index and fetch only the matching byte ranges,
sorted by offset, with nearby ranges coalesced into one read. Each record is its own gzip member.

Tasks open the files through PyArrow, so the folder must be accessible from all executors.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from offerlink.llm.frames import store
from offerlink.operators.hot_keys import look_up
from offerlink.sources import folders

MIN_REVISIT_BYTES = 1_000
FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 4 << 20

_COMMON_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
]
_COMMON_FIELDS += [
    ("record_id", pa.string()),
    ("refers_to", pa.string()),
    ("digest", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_COMMON_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema([*_COMMON_FIELDS, ("payload", pa.binary())])

_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_INDEX_BATCH_ROWS = 10_000


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per page to `<folder>/archives`, then write and return `<folder>/index`.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest `page_id` becomes a response
    record and the rest become revisit records. Null ids sort lowest, and rows tied for the largest
    id are all written as responses.

    Invalid URL characters are percent-encoded, and the header for a null URL or id is omitted.
    Empty input produces an empty index. The index is the source of truth for which files are valid:
    a failed task may leave an orphaned file behind, and its retry writes to a new file name.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", sha1("payload"))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    payloads = look_up(payloads, store(originals, "originals"), ["digest"], "left")
    archives_uri = folders.as_uri(pages.sparkSession, f"{folder}/archives")
    folders.make_folder(pages.sparkSession, f"{folder}/archives")
    date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    index = _build_index(payloads, partial(_write, archives_uri, date, file_bytes))
    return folders.write_and_read(index, f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the `.warc.gz` files in a folder, including third-party ones, streaming each once.

    All record types are included, with nulls for missing headers. A truncated file fails the job,
    and a folder without archives produces an empty index.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    return _build_index(files.select("path"), _scan)


def read_records(
    selected: DataFrame,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the stored record for each selected index row. Revisit records have a null `payload`.

    Duplicate index rows produce duplicate records. A truncated record or a payload digest mismatch
    fails the job.
    """
    offset_bucket = floor(col("offset") / max_read_bytes)
    return (
        selected.select("file", "offset", "length")
        .repartition("file", offset_bucket)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            partial(_read_record_batches, max_gap_bytes, max_read_bytes),
            from_arrow_schema(RECORD_SCHEMA),
        )
    )


def read_pages(index: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Read `page_id`, `url` and `html` for the selected rows (default: all), resolving revisits."""
    source_record_id = coalesce("refers_to", "record_id").alias("record_id")
    requested = (index if selected is None else selected).select(
        "page_id", "url", source_record_id
    )
    source_entries = index.join(requested.select("record_id").distinct(), "record_id")
    payloads = read_records(source_entries.dropDuplicates(["record_id"])).select(
        "record_id", "payload"
    )
    html = col("payload").cast("string").alias("html")
    return look_up(requested, payloads, ["record_id"]).select("page_id", "url", html)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) ranges into reads of at most `max_read_bytes`, or a single range."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > max_gap_bytes or end - group[0][0] > max_read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _build_index(
    df: DataFrame, generate_entries: Callable[[Iterator[dict]], Iterator[dict]]
) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = generate_entries(_iter_rows(batches))
        while chunk := list(islice(entries, _INDEX_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)

    return df.mapInArrow(index_partition, from_arrow_schema(INDEX_SCHEMA))


def _write(
    folder: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    for first_page in pages:
        file = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        offset = 0
        file_system, path = FileSystem.from_uri(file)
        with file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as archive:
            for page in chain([first_page], pages):
                record = _build_record_metadata(page)
                length = archive.write(_encode_record(record, page["payload"], date))
                yield record | {"file": file, "offset": offset, "length": length}
                if (offset := offset + length) >= file_bytes:
                    break


def _scan(files: Iterator[dict]) -> Iterator[dict]:
    for row in files:
        file = quote(row["path"], ":/@")
        offset = 0
        buffer = b""
        file_system, path = FileSystem.from_uri(file)
        with file_system.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as archive:
            while buffer := buffer or archive.read(1 << 16):
                decompressor, chunks, length = (
                    zlib.decompressobj(16 + zlib.MAX_WBITS),
                    [],
                    0,
                )
                while not decompressor.eof:
                    if not (buffer := buffer or archive.read(1 << 16)):
                        raise EOFError(f"{file} is cut off in the record at {offset}")
                    chunks.append(decompressor.decompress(buffer))
                    length += len(buffer) - len(decompressor.unused_data)
                    buffer = decompressor.unused_data
                location = {
                    "file": file,
                    "offset": offset,
                    "length": length,
                    "payload": None,
                }
                yield _decode_record(b"".join(chunks)) | location
                offset += length


def _read_record_batches(
    max_gap_bytes: int, max_read_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file, entries in groupby(_iter_rows(batches), key=itemgetter("file")):
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        file_system, path = FileSystem.from_uri(file)
        with file_system.open_input_file(path) as archive:
            for group in coalesce_ranges(ranges, max_gap_bytes, max_read_bytes):
                base_offset = group[0][0]
                data = archive.read_at(group[-1][1] - base_offset, base_offset)
                members = (
                    data[start - base_offset : end - base_offset]
                    for start, end in group
                )
                yield from _batch_records(
                    _decode_record(gzip.decompress(member)) for member in members
                )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Batch records by uncompressed size, so batches stay bounded at any compression ratio."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        if (
            buffered_bytes := buffered_bytes + len(record["payload"] or b"")
        ) >= MAX_READ_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _build_record_metadata(page: dict) -> dict:
    """Build a page's record metadata. Originals get deterministic ids for revisits to reference."""
    record_id, refers_to = uuid.uuid4().urn, None
    if page["original_id"] is not None:
        original_urn = uuid.uuid5(
            uuid.NAMESPACE_OID, f"{page['original_id']}:{page['digest']}"
        ).urn
        if page["page_id"] == page["original_id"]:
            record_id = original_urn
        else:
            refers_to = original_urn
    return {
        "page_id": page["page_id"],
        "url": page["url"] and quote(page["url"], _URL_SAFE_CHARS),
        "record_type": "revisit" if refers_to else "response",
        "record_id": record_id,
        "refers_to": refers_to,
        "digest": page["digest"],
    }


def _encode_record(record: dict, payload: bytes, date: str) -> bytes:
    refers_to = record["refers_to"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%s" % (
        len(payload),
        b"" if refers_to else payload,
    )
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": record["url"],
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record["digest"])).decode(),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to
        and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_text.encode(), block), 1, mtime=0
    )


def _decode_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    if not header_bytes.startswith(b"WARC/1."):
        raise ValueError("This is not a WARC record")
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")
    )
    headers = {name.lower(): value.strip(" \t<>") for name, _, value in fields}
    length = int(headers["content-length"])
    if body[length:].strip():
        raise ValueError(
            "A gzip member holds more than one record, so none can be read alone"
        )
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = declared_digest = _parse_sha1_digest(
        headers.get("warc-payload-digest", "")
    )
    if headers["warc-type"] == "revisit":
        payload = None
    elif declared_digest not in (None, digest := hashlib.sha1(payload).hexdigest()):
        raise ValueError(
            f"The payload of {headers['warc-record-id']} has another digest"
        )
    page_id = headers.get("warc-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to") if payload is None else None,
        "digest": digest,
        "payload": payload,
    }


def _parse_sha1_digest(header: str) -> str | None:
    """Return a base32 or base16 SHA-1 digest as hex, or None for any other algorithm."""
    algorithm, _, value = header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
