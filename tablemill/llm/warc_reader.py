"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

1. Tasks parse each package's central directory, including ZIP64, and locate its WARC files and CDXJ indexes.
2. The indexes are read in byte-range splits to get the location of every record in its package.
3. The locations are partitioned by package and byte range, and nearby records are fetched with one range read.

Packages of any size can therefore be read in parallel, and only locations are shuffled, never payloads. To fetch a
subset of records, filter or join the result of ``read_index`` and pass it to ``read_records``.
"""

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemill.llm.warc_record import GZIP_WBITS, parse_record
from tablemill.llm.zip_directory import DEFLATED, STORED, list_members
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize

RANGE_BYTES = 4 << 20

_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_RAW_DEFLATE = -zlib.MAX_WBITS
_READ_BYTES = 1 << 18

# Reading through a gap of up to this many bytes is cheaper than issuing another request.
_MAX_GAP_BYTES = 1 << 16

_MEMBER_KEY_FIELDS = [("path", pa.string()), ("name", pa.string())]
_MEMBER_SCHEMA = pa.schema(
    [
        *_MEMBER_KEY_FIELDS,
        ("method", pa.int32()),
        ("offset", pa.int64()),
        ("size", pa.int64()),
        ("is_index", pa.bool_()),
    ]
)
_METADATA_FIELDS = [(name, pa.string()) for name in ("timestamp", "url", "mime")]
_ENTRY_SCHEMA = pa.schema(
    [
        *_MEMBER_KEY_FIELDS,
        ("start", pa.int64()),
        ("length", pa.int64()),
        *_METADATA_FIELDS,
    ]
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
        "error": pa.string(),
    }
)


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all indexed records in the packages by chaining ``read_index`` and ``read_records``."""
    return read_records(read_index(packages, range_bytes), range_bytes)


def read_index(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return one row per index entry for the package URIs in the ``path`` column, without reading any records.

    Each row has the package ``path``, the record's ``offset`` and ``length`` within it, and the nullable
    ``timestamp``, ``url`` and ``mime`` from the index. Null and duplicate paths are dropped. The job fails if a package
    does not support range reads because it lacks a central directory or index, or has a ZIP-compressed WARC file.
    """
    paths = packages.select("path").dropna().distinct()
    members = materialize(
        _spread(paths, "path").mapInArrow(
            _locate_members, from_arrow_schema(_MEMBER_SCHEMA)
        )
    )

    # Compressed indexes are not splittable and must be read from the start.
    split_size = F.when(
        (F.col("method") == STORED) & ~F.col("name").endswith(".gz"), range_bytes
    ).otherwise(F.col("size"))
    indexes = members.where("is_index AND size > 0").withColumn("step", split_size)
    splits = indexes.withColumn(
        "start", F.explode(F.expr("sequence(0, size - 1, step)"))
    )
    entries = _spread(splits, "path", "name", "start").mapInArrow(
        _read_indexes, from_arrow_schema(_ENTRY_SCHEMA)
    )

    joined = lookup(
        entries,
        members.where("NOT is_index").select("path", "name", "offset", "size"),
        ["path", "name"],
    )
    bounds_error = F.raise_error(
        F.format_string("%s: the index points outside the member %s", "path", "name")
    )
    offset = F.when(
        F.expr("start >= 0 AND start + length <= size"), F.expr("offset + start")
    ).otherwise(bounds_error)
    return joined.select(
        "path", offset.alias("offset"), "length", *dict(_METADATA_FIELDS)
    )


def read_records(entries: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the record at each distinct ``(path, offset, length)``, skipping entries where any of these is null.

    Each row has the record's ``path`` and ``offset``, its ``headers`` keyed by lowercase name, its ``payload`` without
    HTTP headers, and the ``payload_sha1`` of those bytes. Records that are corrupt or fail digest validation have
    only ``path``, ``offset`` and ``error`` set.
    """
    locations = entries.selectExpr(
        "path", "offset", "length", f"offset div {range_bytes} AS stretch"
    ).dropna()
    range_groups = _spread(locations, "path", "stretch").groupBy("path", "stretch")
    return range_groups.applyInArrow(
        _read_record_range, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the ``headers`` of each response and revisit, with the size and SHA-1 of its resolved payload.

    ``original_headers`` holds the headers of the response that a revisit refers to. A revisit without WARC-Refers-To
    is matched by payload digest, with ties broken by the lowest record id. If the response is not in ``records``,
    the original headers, size and digest are null. A corrupt record fails the job.
    """
    headers = F.when(F.isnull("error"), F.col("headers")).otherwise(
        F.raise_error(F.format_string("%s at %d: %s", "path", "offset", "error"))
    )
    projected = records.select(
        headers.alias("headers"),
        F.length("payload").cast("bigint").alias("bytes"),
        "payload_sha1",
    )
    metadata = materialize(projected)
    record_type, record_id, refers_to, digest = (
        F.col("headers")[f"warc-{name}"]
        for name in ("type", "record-id", "refers-to", "payload-digest")
    )
    responses = metadata.where(record_type == "response")
    revisits = metadata.where(record_type == "revisit").select(
        "headers", F.coalesce(refers_to, digest).alias("id")
    )
    candidates = responses.select(
        F.explode(F.array(record_id, digest)).alias("id"),
        F.struct("*").alias("original"),
    )
    min_by_id = F.min_by(
        "original", F.struct(F.col("original.headers")["warc-record-id"])
    ).alias("original")
    originals = (
        lookup(candidates, revisits.select("id").distinct(), "id", "semi")
        .groupBy("id")
        .agg(min_by_id)
    )
    resolved = lookup(revisits, originals, "id").select(
        "headers",
        "original.bytes",
        "original.payload_sha1",
        F.col("original.headers").alias("original_headers"),
    )
    return responses.unionByName(resolved, allowMissingColumns=True).withColumnRenamed(
        "bytes", "payload_bytes"
    )


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    The rows are small but expensive to process, and Spark would otherwise coalesce them into too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _locate_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with _open(path) as file:
                members = list(list_members(file))
            indexes = [
                member for member in members if member.name.endswith(_INDEX_SUFFIXES)
            ]
            warcs = [
                member for member in members if member.name.endswith(_WARC_SUFFIXES)
            ]
            if (
                warcs
                and not indexes
                or any(index.method not in (STORED, DEFLATED) for index in indexes)
            ):
                raise ValueError("there is no readable index")
            if any(warc.method != STORED for warc in warcs):
                raise ValueError("a WARC file is not stored as it is")
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
        rows = [
            {
                **member._asdict(),
                "path": path,
                "name": posixpath.basename(member.name),
                "is_index": is_index,
            }
            for is_index, group in ((True, indexes), (False, warcs))
            for member in group
        ]
        yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a single stream or multiple concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("a compressed index is cut off")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield each line that follows a newline within the index split. The first split also yields the first line."""
    start = split["offset"] + split["start"]
    end = split["offset"] + split["size"]
    chunks = (
        file.read_at(min(_READ_BYTES, end - offset), offset)
        for offset in range(start, end, _READ_BYTES)
    )
    if split["method"] == DEFLATED:
        chunks = _decompress_chunks(chunks, _RAW_DEFLATE)
    if split["name"].endswith(".gz"):
        chunks = _decompress_chunks(chunks, GZIP_WBITS)
    bytes_consumed = 0
    is_last_split = start + split["step"] >= end
    for line in _iter_lines(chunks):
        if bytes_consumed > split["step"] and not is_last_split:
            return
        if bytes_consumed or not split["start"]:
            yield line
        bytes_consumed += len(line) + 1


def _parse_entry(path: str, line: bytes) -> tuple:
    """Parse a CDXJ line (sort key, timestamp and JSON object) into a row matching ``_ENTRY_SCHEMA``."""
    _, timestamp, json_fields = line.split(b" ", 2)
    entry = json.loads(json_fields)
    location = (
        posixpath.basename(entry["filename"]),
        int(entry["offset"]),
        int(entry["length"]),
    )
    return path, *location, timestamp.decode(), entry.get("url"), entry.get("mime")


def _read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open(split["path"]) as file:
            lines = (
                line
                for line in _iter_index_lines(file, split)
                if line.strip() and not line.startswith(b"!meta ")
            )
            for entries in batched(
                (_parse_entry(split["path"], line) for line in lines), 10_000
            ):
                yield pa.record_batch(list(zip(*entries)), _ENTRY_SCHEMA)


def fetch_spans(
    file: pa.NativeFile, spans: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each distinct ``(offset, length)``, coalescing nearby spans into one read."""
    span_groups, end = [], 0
    for offset, length in sorted(set(spans)):
        if not span_groups or offset > end + _MAX_GAP_BYTES:
            span_groups.append([])
        span_groups[-1].append((offset, length))
        end = max(end, offset + length)
    for group in span_groups:
        start = group[0][0]
        data = file.read_at(max(map(sum, group)) - start, start)
        for offset, length in group:
            yield offset, data[offset - start : offset - start + length]


def _read_record_range(places: pa.Table) -> pa.Table:
    path, records = places["path"][0].as_py(), []
    with _open(path) as file:
        for offset, data in fetch_spans(
            file, zip(places["offset"].to_pylist(), places["length"].to_pylist())
        ):
            try:
                record = parse_record(data)
            except (ValueError, zlib.error) as error:
                record = {"error": str(error)}
            records.append({"path": path, "offset": offset, **record})
    return pa.Table.from_pylist(records, _RECORD_SCHEMA)
