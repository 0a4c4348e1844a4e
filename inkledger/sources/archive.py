"""The file archive: one PDF per key, on any filesystem that Arrow supports (local mount, HDFS, S3, GCS, Azure)."""

import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from inkledger.schemas import BIGINT, STRING, TIMESTAMP_NTZ, string_schema, struct
from inkledger.session import get_shuffle_partitions
from inkledger.sources.folders import resolve_uri

CONTENT_TYPE = "application/pdf"
RECEIPT_SCHEMA = struct(
    s3_id=STRING,
    id=STRING,
    size_bytes=BIGINT,
    sha256=STRING,
    modified_at=TIMESTAMP_NTZ,
    path=STRING,
)

_OBJECT_STORES = ("s3", "gcs", "abfs")
_MAX_CONCURRENT_REQUESTS = 16
# Length limits for a single filesystem path segment and for a full object store key.
_MAX_NAME_BYTES, _MAX_OBJECT_KEY_BYTES = 255, 1024

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def relative_path(key: str, max_name_bytes: int = _MAX_NAME_BYTES) -> str:
    """Return a key's sanitized path relative to the archive root, leaving the key unchanged where possible.

    Owner values from the service are unvalidated. A segment that is an invalid file name or would allow path traversal
    is replaced by a percent sign and its SHA-256. The file's receipt records the resulting ``path``.
    """

    def sanitize_segment(segment: str) -> str:
        is_valid = (
            segment not in ("", ".", "..")
            and "\0" not in segment
            and len(segment.encode()) <= max_name_bytes
        )
        if is_valid and not re.fullmatch("%[0-9a-f]{64}", segment):
            return segment
        return "%" + hashlib.sha256(segment.encode()).hexdigest()

    return "/".join(sanitize_segment(segment) for segment in key.split("/"))


def _resolve_store_path(store: fs.FileSystem, root: str, key: str) -> str:
    """Resolve a key's path. Object stores have no segment limit, so long segments are hashed only if the key won't fit."""
    if store.type_name in _OBJECT_STORES:
        path = relative_path(key, _MAX_OBJECT_KEY_BYTES)
        if len(f"{root}/{path}".partition("/")[2].encode()) <= _MAX_OBJECT_KEY_BYTES:
            return path
    return relative_path(key)


def _write(store: fs.FileSystem, path: str, content: bytes) -> None:
    with store.open_output_stream(
        path, compression=None, metadata={"Content-Type": CONTENT_TYPE}
    ) as stream:
        stream.write(content)


def _read_bytes(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_file(path) as stream:
        return stream.read()


def _store_file(store: fs.FileSystem, root: str, file: dict, read_back: bool) -> dict:
    """Write one file atomically, so that a task failure can't leave it incomplete, and return its receipt."""
    rel_path = _resolve_store_path(store, root, file["s3_id"])
    path = f"{root}/{rel_path}"
    content = file["content"]
    if store.type_name in _OBJECT_STORES:
        _write(store, path, content)
    else:
        # Shard temporary files across 256 directories to avoid contention between tasks.
        temp_name = uuid.uuid4().hex
        temp_path = f"{root}/_incoming/{temp_name[:2]}/{temp_name}"
        for file_path in (temp_path, path):
            store.create_dir(posixpath.dirname(file_path))
        _write(store, temp_path, content)
        store.move(temp_path, path)
    if read_back and _read_bytes(store, path) != content:
        raise OSError(f"{path} doesn't hold the bytes that were written to it")
    return {
        "s3_id": file["s3_id"],
        "id": file["id"],
        "size_bytes": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
        "modified_at": datetime.now(UTC).replace(tzinfo=None),
        "path": rel_path,
    }


def _check_file(store: fs.FileSystem, root: str, receipt: dict) -> dict:
    try:
        content = _read_bytes(
            store, f"{root}/{receipt['path'] or relative_path(receipt['s3_id'])}"
        )
    except FileNotFoundError:
        state = "missing"
    else:
        state = (
            "ok"
            if hashlib.sha256(content).hexdigest() == receipt["sha256"]
            else "changed"
        )
    return {"s3_id": receipt["s3_id"], "state": state}


def _map_files(
    df: DataFrame, root: str, func: Callable[..., dict], output_schema: StructType
) -> DataFrame:
    """Apply ``func(store, root, row)`` to each row. For remote stores, each task issues requests concurrently."""
    uri = re.sub(r"^s3[an]:", "s3:", resolve_uri(df.sparkSession, root))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store, base_path = fs.FileSystem.from_uri(uri)
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            map_func = map if store.type_name == "local" else pool.map
            for batch in batches:
                if results := list(
                    map_func(partial(func, store, base_path), batch.to_pylist())
                ):
                    yield pa.RecordBatch.from_pylist(results)

    return df.mapInArrow(process_partition, output_schema)


def store_files(files: DataFrame, root: str, read_back: bool = False) -> DataFrame:
    """Write each row's ``content`` under its ``s3_id``, which must be unique, and return one receipt per file.

    Files are written lazily by the tasks that compute the result. Writes are idempotent across task retries.
    ``read_back`` verifies each file by rereading it after the write, which doubles the I/O.
    """
    write_file = partial(_store_file, read_back=read_back)
    return _map_files(
        files.select("s3_id", "id", "content"), root, write_file, RECEIPT_SCHEMA
    )


def check_files(receipts: DataFrame, root: str) -> DataFrame:
    """Verify each file against its receipt's checksum, and return its ``state``: ``ok``, ``changed`` or ``missing``."""
    # Repartition explicitly: receipts are tiny compared to their files, so input size doesn't reflect the parallelism needed.
    partitioned = receipts.select("s3_id", "path", "sha256").repartition(
        get_shuffle_partitions(receipts.sparkSession), "s3_id"
    )
    return _map_files(partitioned, root, _check_file, string_schema("s3_id", "state"))
