"""Web archives (WARC 1.1): writing pages, making whole-file gzip archives seekable, and reading them by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` does this once per file, rewriting each record as a separate gzip member and storing the offsets
in a sidecar index. ``read_records`` then has random access to the records, with many tasks per file.

Folders may be on any filesystem that both Spark and Arrow support. Writes are atomic and file names are deterministic,
so task retries after executor loss leave no partial or duplicate archives.
"""

import base64
import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    struct,
    to_json,
    unhex,
    when,
)

from inkledger.llm.frames import map_rows, checkpoint_and_release_shuffle, sanitize_text
from inkledger.operators.joins import lookup_join
from inkledger.session import get_shuffle_partitions
from inkledger.sources.folders import resolve_uri, list_names

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "offset long, length long, record_type string, record_id string, target_uri string, payload_digest string"
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, refers_to string,"
    " headers map<string, string>, payload binary, payload_digest string"
)
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31
_CHUNK_BYTES = 1 << 20
_MOST_HEADER_BYTES = 16 << 20
_SPLIT_BYTES = 32 << 20
_OBJECT_STORES = ("s3", "gcs", "abfs")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", quote(uri, safe=punctuation))
    )


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that is atomically committed to ``uri`` on close. Object stores do this natively."""
    filesystem, path = _resolve_filesystem(uri)
    write_path = path
    if filesystem.type_name not in _OBJECT_STORES:
        filesystem.create_dir(posixpath.dirname(path))
        write_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        write_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    if write_path != path:
        filesystem.move(write_path, path)


def _ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    return resolve_uri(spark, folder)


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def build_page_records(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 0,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Build one record per page for ``write_archives``. The payload is the UTF-8 encoded HTML, or empty if null.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) becomes the
    response and the rest become revisits that refer to it. Rows with the same id, URL and HTML produce identical
    records. A missing URL defaults to ``about:blank``. If there are few duplicate payloads, Spark broadcasts their
    digests and the pages are not shuffled.
    """
    page_id = col(key)
    payload = sanitize_text(html).cast("binary")
    uri = coalesce(nullif(sanitize_text(url), lit("")), lit("about:blank"))
    hashed_pages = pages.select(
        page_id.alias("page_id"),
        uri.alias("uri"),
        payload.alias("payload"),
        unhex(F.sha1(payload)).alias("sha1"),
    )
    record_hash = md5(to_json(struct("page_id", "uri", "sha1")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = hashed_pages.withColumn("record_id", record_id)
    first_record = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "record_id", "uri")
    )
    duplicate_digests = (
        records.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(first_record.alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    original = when(col("original.record_id") != col("record_id"), col("original"))
    return lookup_join(
        records, checkpoint_and_release_shuffle(duplicate_digests), "sha1"
    ).select(
        *records.columns,
        original["record_id"].alias("refers_to"),
        original["uri"].alias("refers_to_uri"),
    )


def _serialise_record(record: dict, date: str) -> bytes:
    payload = record["payload"]
    is_revisit = record["refers_to"] is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["uri"], safe=punctuation),
        "WARC-Payload-Digest": _format_digest(record["sha1"]),
    }
    if record["page_id"] is not None:
        fields[PAGE_ID_FIELD] = quote(str(record["page_id"]))
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record["refers_to"]
        fields["WARC-Refers-To-Target-URI"] = quote(
            record["refers_to_uri"], safe=punctuation
        )
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def write_archives(
    records: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    whole_file: bool = False,
    level: int = 4,
) -> DataFrame:
    """Write the output of ``build_page_records`` to an empty folder, one archive per non-empty partition.

    Each record is a separate gzip member. With ``whole_file`` the archive is a single gzip stream instead, which is
    smaller but not seekable. Returns each ``file`` with its ``records`` count.
    """
    target_dir = _ensure_empty_folder(records.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        if (first_row := next(rows, None)) is None:
            return
        uri = f"{target_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP)
        record_count = 0
        with _open_atomic_output(uri) as archive:
            for row in chain([first_row], rows):
                record = _serialise_record(row, date)
                archive.write(
                    compressor.compress(record)
                    if whole_file
                    else zlib.compress(record, level, _GZIP)
                )
                record_count += 1
            if whole_file:
                archive.write(compressor.flush())
        yield {"file": uri, "records": record_count}

    return checkpoint_and_release_shuffle(
        map_rows(records, write_partition, "file string, records long")
    )


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at end of stream."""
    while (line := stream.readline(_MOST_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record doesn't begin with its version")
    header, fields, name = bytearray(line), {}, None
    while (line := stream.readline(_MOST_HEADER_BYTES - len(header))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("a record's header has no end")
        header += line
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no length")
    return bytes(header + line), fields


def _extract_index_fields(fields: dict[str, str]) -> dict:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"),
    }


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[bytes, dict[str, str]]]:
    """Yield each record of a decompressed stream as a gzip member, along with its header fields.

    Record contents are unchanged, and only one compressed record is held in memory at a time.
    """
    while parsed_header := _read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(level, wbits=_GZIP)
        remaining_bytes = int(fields["content-length"])
        parts = [compressor.compress(header)]
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))
        ):
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        if (terminator := stream.read(4)) != b"\r\n\r\n":
            raise CorruptArchiveError("a record doesn't end where its length says")
        yield b"".join(
            [*parts, compressor.compress(terminator), compressor.flush()]
        ), fields


def _normalise_archive(source_uri: str, target_dir: str, level: int) -> dict:
    stem = re.sub(r"(\.warc)?(\.gz)?$", "", posixpath.basename(source_uri)).lstrip("._")
    # Append a hash of the source URI, since archives in different folders may share a name.
    uri = f"{target_dir}/{stem}-{hashlib.sha256(source_uri.encode()).hexdigest()[:16]}.warc.gz"
    filesystem, path = _resolve_filesystem(source_uri)
    offset, record_count, error = 0, 0, None
    # Close the archive before its index, so an index never references a missing file.
    with filesystem.open_input_file(path) as file, _open_atomic_output(
        uri + INDEX_SUFFIX
    ) as index, _open_atomic_output(uri) as archive:
        reader = io.BufferedReader(file, _CHUNK_BYTES)
        try:
            for member, fields in _iter_gzip_members(
                gzip.open(reader) if reader.peek(2)[:2] == b"\x1f\x8b" else reader,
                level,
            ):
                entry = {
                    "offset": offset,
                    "length": len(member),
                    **_extract_index_fields(fields),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset, record_count = offset + archive.write(member), record_count + 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source_uri,
        "file": uri,
        "records": record_count,
        "bytes": offset,
        "error": error,
    }


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the archives in the folder, returning their URIs in a ``file`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("file"))


def normalise_archives(files: DataFrame, folder: str, *, level: int = 4) -> DataFrame:
    """Rewrite each ``file`` into an empty folder with one gzip member per record and a sidecar index.

    A file may be single-member gzip, multi-member gzip or uncompressed; it is streamed once, by one task. Returns each
    ``source`` with its new ``file``, ``records`` and ``bytes``. For a corrupt source, the complete records before the
    corruption are kept and ``error`` is set. Null and duplicate paths are dropped. Source files are never modified.
    """
    target_dir = _ensure_empty_folder(files.sparkSession, folder)
    source_files = checkpoint_and_release_shuffle(
        files.select("file").dropna().distinct()
    )

    def normalise_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (_normalise_archive(row["file"], target_dir, level) for row in rows)

    repartitioned_df = source_files.repartition(
        max(
            1,
            min(source_files.count(), 16 * get_shuffle_partitions(files.sparkSession)),
        )
    )
    return checkpoint_and_release_shuffle(
        map_rows(
            repartitioned_df,
            normalise_partition,
            "source string, file string, records long, bytes long, error string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's sidecar indexes, adding each entry's archive ``file``. Filter them to read fewer records."""
    if not list_names(spark, folder):
        return spark.createDataFrame([], f"{INDEX_SCHEMA}, file string")
    entries = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "file", regexp_replace("_metadata.file_path", re.escape(INDEX_SUFFIX) + "$", "")
    )


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP))
    _, fields = _read_header(stream)
    record = {
        **_extract_index_fields(fields),
        "refers_to": fields.get("warc-refers-to"),
        "headers": fields,
        "payload": None,
    }
    if record["record_type"] != "revisit":
        payload = stream.read(int(fields["content-length"]))
        if fields.get("content-type", "").startswith("application/http"):
            payload = b"".join(re.split(rb"\n\r?\n", payload, maxsplit=1)[1:])
        record |= {
            "payload": payload,
            "payload_digest": _format_digest(hashlib.sha1(payload).digest()),
        }
    return record


def _read_entries(entries: Iterator[dict]) -> Iterator[dict]:
    for uri, file_entries in groupby(entries, itemgetter("file")):
        filesystem, path = _resolve_filesystem(uri)
        with io.BufferedReader(
            filesystem.open_input_file(path), _CHUNK_BYTES
        ) as archive:
            for entry in file_entries:
                archive.seek(entry["offset"])
                yield {
                    "file": uri,
                    "offset": entry["offset"],
                    **_parse_member(archive.read(entry["length"])),
                }


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index`` as ``RECORD_SCHEMA`` rows. Only the index entries are shuffled.

    ``payload`` is the content block without HTTP headers, and ``payload_digest`` is computed from it. Revisit records
    have a null payload and take the digest from their header.
    """
    split_id = floor(col("offset") / _SPLIT_BYTES)
    entries = index.select("file", "offset", "length").repartition(
        get_shuffle_partitions(index.sparkSession), "file", split_id
    )
    return map_rows(
        entries.sortWithinPartitions("file", "offset"), _read_entries, RECORD_SCHEMA
    )
