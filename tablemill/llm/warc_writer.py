"""Write web pages as WARC records in ZIP packages with a WACZ-style layout.

Each task streams its pages into size-limited packages. A package contains one WARC file, with each record gzipped
separately, and a CDXJ index. Both are stored without ZIP compression so that readers can seek within them.
"""

import gzip
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import split_batches
from tablemill.llm.texts import digest, null_to_empty
from tablemill.operators.relational import lookup
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize_with_metrics

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 100_000
MAX_BROADCAST_BYTES = 16 << 20
PAGE_ID_HEADER = "Page-ID"

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 96


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per page to packages in a new folder and return the package manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the
    response record and the rest become revisit records. Null IDs sort lowest, ties are broken by hash, and exact
    duplicate rows produce identical records. Null HTML becomes an empty payload, and a null or empty URL becomes
    "about:blank".

    Each task attempt writes to unique file names. The manifest, a ``(path, records)`` table saved in the folder,
    lists only packages from attempts that Spark accepted, so executor loss cannot drop or duplicate records.

    Only ``page_id``, ``url`` and ``html`` are read. Pages are never split. Empty input produces an empty manifest.
    """
    payload = null_to_empty("html").cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), digest("html").alias("content")
    )
    record_id = digest(F.to_json(F.struct("page_id", "url", "content")))
    page = F.struct("page_id", record_id.alias("record_id"), "url")
    records_df = hashed_df.select(page.alias("page"), "content", "payload")
    records_df = lookup(
        records_df,
        _select_revisit_originals(
            records_df.filter(F.length("payload") >= min_revisit_bytes)
        ),
        "content",
    )

    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_fn = partial(
        _write_partition,
        folder=_qualify_path(pages_df, folder),
        moment=capture_time,
        package_bytes=package_bytes,
    )
    prepared_df = records_df.select(
        "page", "original", "payload", F.sha1("payload").alias("sha1")
    )
    return save_table(
        prepared_df.mapInArrow(write_fn, "path string, records bigint"),
        f"{folder}/manifest",
        "errorifexists",
    )


def _select_revisit_originals(records_df: DataFrame) -> DataFrame:
    """Select the highest-ID page per duplicate ``content`` hash. Broadcast a small result to avoid shuffling payloads."""
    grouped_df = records_df.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    )
    size_sql = f"coalesce(sum(coalesce(octet_length(original.url), 0) + {_ROW_OVERHEAD_BYTES}), 0)"
    originals_df, metrics = materialize_with_metrics(
        grouped_df.filter("pages > 1").drop("pages"), bytes=size_sql
    )
    return (
        F.broadcast(originals_df)
        if metrics["bytes"] <= MAX_BROADCAST_BYTES
        else originals_df
    )


def _qualify_path(df: DataFrame, folder: str) -> str:
    """Return a fully qualified URI so that tasks do not treat a path on the default file system as local."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_uri(page: dict) -> str:
    return f"<{uuid.UUID(bytes=page['record_id'], version=5).urn}>"


def _format_record(row: dict, moment: datetime) -> tuple[bytes, str]:
    """Return a page's serialized WARC record and the media type for its index entry."""
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    is_revisit = original is not None and original != page
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_uri(page),
        "WARC-Date": f"{moment:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{row['sha1']}",
        PAGE_ID_HEADER: page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_uri(original)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = headers["WARC-Date"]
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_lines.encode(), block), (
        "warc/revisit" if is_revisit else "text/html"
    )


def _surt_key(url: str) -> str:
    """Return the SURT sort key for a URL: lowercased, with the scheme removed and the host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _write_package(
    stream: pa.NativeFile, rows: Iterator[dict], moment: datetime, package_bytes: int
) -> int:
    """Write rows until the package reaches its size or record limit, and return the record count."""
    index_lines, offset = [], 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for row in rows:
                record, media_type = _format_record(row, moment)
                length = warc.write(gzip.compress(record, compresslevel=1, mtime=0))
                url = _target_uri(row["page"]["url"])
                entry = {
                    "url": url,
                    "mime": media_type,
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": length,
                }
                index_lines.append(
                    f"{_surt_key(url)} {moment:%Y%m%d%H%M%S} {json.dumps(entry)}\n"
                )
                offset += length
                if offset >= package_bytes or len(index_lines) == PACKAGE_RECORDS:
                    break
        package.writestr("indexes/index.cdxj", "".join(sorted(index_lines)))
        resources = [
            {"path": member.filename, "bytes": member.file_size}
            for member in package.infolist()
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, moment: datetime, package_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches(batches, "payload", _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    for first_row in rows:
        uri = f"{folder}/packages/{uuid.uuid4().hex}.wacz"
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            record_count = _write_package(
                stream, chain([first_row], rows), moment, package_bytes
            )
        yield pa.record_batch({"path": [uri], "records": [record_count]})
