"""A deterministic, sharded WARC writer and its reader. The same pages always produce byte-identical files.

Pages are range-partitioned by id into shards of similar byte size, and each shard rolls over to a new file at a
compressed size limit. Tasks write to a temporary path, then rename the finished file to include its checksum, so
retries are idempotent. The manifest is published last with a single rename, and only the files it lists belong to the
archive.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, length, sha2

from starloom.llm.tasks import arrow_schema, ship_library
from starloom.llm.warc_records import (
    Capture,
    iter_gzip_members,
    build_warcinfo_record,
    build_page_record,
    parse_page,
)
from starloom.operators.ranges import SortKey, range_index
from starloom.operators.skew import salted_join
from starloom.runtime import union_all
from starloom.sources.folders import Folder, Scratch

MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file string, shard int, part int, n_records long, n_bytes long, sha256 string"
)
_RECORD_SCHEMA = (
    "file string, offset long, page_id long, url string, record_type string, record_id string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string"
)
_EPOCH = datetime.fromtimestamp(0, UTC)
_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 32
_MAX_SHARDS = 32_768
# A small archive is still spread over up to this many shards, of at least this many bytes.
_MIN_SHARDS = 16
_MIN_SHARD_BYTES = 4 * 1024 * 1024
_READ_BYTES = 16 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_ROWS_PER_CHUNK = 256


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-qualified path to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )


@contextmanager
def _temporary_path(files: FileSystem, folder: str) -> Iterator[str]:
    """Yield a unique hidden path, and delete any file left at that path on exit."""
    path = f"{folder}/.{uuid.uuid4().hex}.open"
    try:
        yield path
    finally:
        if files.get_file_info(path).is_file:
            files.delete_file(path)


def _with_archive_position(pages: DataFrame) -> DataFrame:
    """Add the range partition key `place`. Hashing the payload and URL avoids skew from duplicate or null ids."""
    url = "make_valid_utf8(CAST(url AS string)) AS url"
    payload = "CAST(coalesce(html, '') AS binary) AS payload"
    df = pages.selectExpr("CAST(page_id AS bigint) AS page_id", url, payload)
    return df.withColumn(
        "place", expr(f"array(coalesce(page_id, {-(2**63)}L), xxhash64(payload, url))")
    )


def _compute_shard_boundaries(captures: DataFrame, shard_bytes: int) -> list[SortKey]:
    """Compute shard boundaries from a size-weighted, hash-based sample that is independent of input partitioning."""
    [total] = captures.selectExpr("coalesce(sum(n_bytes), 0)").first()
    n_shards = min(
        _MAX_SHARDS,
        max(
            1,
            math.ceil(total / shard_bytes),
            min(_MIN_SHARDS, total // _MIN_SHARD_BYTES),
        ),
    )
    stride = total // (n_shards * _SAMPLES_PER_SHARD) + 1
    draw_counts = captures.selectExpr(
        "place", f"(n_bytes + pmod(xxhash64(place), {stride})) DIV {stride} AS draws"
    )
    sample = sorted(
        sort_key
        for sort_key, count in draw_counts.filter("draws > 0").collect()
        for _ in range(count)
    )
    return [
        sample[len(sample) * shard // n_shards]
        for shard in range(1, n_shards)
        if sample
    ]


def _find_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages that duplicate the payload of an `original`, the copy with the largest (page_id, url)."""
    eligible = captures.filter(col("n_bytes") >= min_revisit_bytes + _HEADER_BYTES)
    originals = eligible.groupBy("fingerprint").agg(
        expr("max(struct(page_id, url)) AS original")
    )
    joined = salted_join(eligible, originals, ["fingerprint"], "inner")
    return joined.filter("struct(page_id, url) < original").select(
        "place", "page_id", "url", "fingerprint", "original"
    )


def _serialize_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[int, bytes]]:
    """Yield (shard, record) for each distinct page. A revisit marker row must immediately precede its page."""
    original_by_capture, previous = {}, None
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            for row in batch.slice(start, _ROWS_PER_CHUNK).to_pylist():
                capture = Capture(row["page_id"], row["url"], row["fingerprint"])
                if row["original"]:
                    original_by_capture = {
                        capture: Capture(
                            **row["original"], fingerprint=capture.fingerprint
                        )
                    }
                elif capture != previous:
                    previous = capture
                    yield row["shard"], build_page_record(
                        capture, row["payload"], date, original_by_capture.get(capture)
                    )


@dataclass(frozen=True)
class _ShardWriter:
    location: str
    date: str
    file_bytes: int
    entry_schema: pa.Schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _serialize_records(batches, self.date)
        entries = []
        pending = next(records, None)
        while pending:
            entry, pending = self._write_file(len(entries), pending, records)
            entries.append(entry)
        yield pa.RecordBatch.from_pylist(entries, self.entry_schema)

    def _write_file(
        self,
        part: int,
        first: tuple[int, bytes],
        remaining: Iterator[tuple[int, bytes]],
    ) -> tuple:
        """Write records until the file is full. Return its manifest entry and the record that did not fit, if any."""
        fs, folder = _resolve_filesystem(self.location)
        stem = f"{first[0]:05d}-{part:05d}"
        warcinfo = build_warcinfo_record(
            f"{stem}-{hashlib.sha256(first[1]).hexdigest()}", self.date
        )
        checksum = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_records = 0
        pending = None
        with _temporary_path(fs, folder) as temp_path:
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                stream.write(warcinfo)
                for shard, record in chain([first], remaining):
                    if n_records and n_bytes + len(record) > self.file_bytes:
                        pending = shard, record
                        break
                    stream.write(record)
                    checksum.update(record)
                    n_bytes, n_records = n_bytes + len(record), n_records + 1
            file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
            if not fs.get_file_info(f"{folder}/{file_name}").is_file:
                fs.move(temp_path, f"{folder}/{file_name}")
        file_stats = {
            "n_records": n_records,
            "n_bytes": n_bytes,
            "sha256": checksum.hexdigest(),
        }
        return {
            "file": file_name,
            "shard": first[0],
            "part": part,
            **file_stats,
        }, pending


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime = _EPOCH,
    file_bytes: int = 10**9,
    shard_bytes: int = 4 * 10**9,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Archive each row's `page_id`, `url` and `html` under `path` on shared storage, and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest (id, URL) becomes the
    response record and the rest become revisit records. A file exceeds `file_bytes` only if it holds a single oversized
    record. Null html becomes an empty payload, a null URL becomes "about:blank", null ids sort first, and duplicate
    rows are written once. Payloads are shuffled once. Invalid UTF-8 is preserved in payloads and replaced with U+FFFD
    in URLs.

    Raises FileExistsError if `path` already has a manifest. An interrupted run that left no manifest is safe to retry.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, path)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{path} already holds an archive")
    ship_library(spark)
    folder.create()
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = _ShardWriter(
        folder.qualified_path(), date, file_bytes, arrow_schema(_MANIFEST_SCHEMA)
    )
    df = _with_archive_position(pages).withColumn("fingerprint", sha2("payload", 256))
    with Scratch(spark) as scratch:
        captures = scratch.stage(
            df.withColumn("n_bytes", length("payload") + _HEADER_BYTES).drop("payload")
        )
        bounds = _compute_shard_boundaries(captures, shard_bytes)
        df = union_all([df, _find_revisits(captures, min_revisit_bytes)])
        shards = df.withColumn(
            "shard", range_index(col("place"), bounds)
        ).repartitionById(len(bounds) + 1, "shard")
        sorted_df = shards.sortWithinPartitions(
            "page_id", "url", "fingerprint", isnull("original")
        ).drop("place")
        entries = scratch.stage(sorted_df.mapInArrow(writer, _MANIFEST_SCHEMA))
        (folder / MANIFEST).publish(entries.orderBy("file"))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each `file` of a completed archive with its `shard`, `part`, `n_records`, `n_bytes` and `sha256`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST}")


def _read_file(location: str, entry: dict) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(location)
    checksum = hashlib.sha256()

    def read_chunks() -> Iterator[bytes]:
        with fs.open_input_stream(
            f"{folder}/{entry['file']}", compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            while chunk := stream.read(_READ_BYTES):
                checksum.update(chunk)
                yield chunk

    for offset, record in iter_gzip_members(read_chunks()):
        if page := parse_page(record):
            yield {"file": entry["file"], "offset": offset, **page}
    if checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} is not the file that the manifest lists")


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page, with its record's `file` and `offset`. Corrupt data fails the read.

    A revisit has no `payload` but keeps the original's size and digest. It references its response record by page id in
    `refers_to` and by `record_id` in `refers_to_record`. Files are streamed, a few per task.
    """
    ship_library(spark)
    location = Folder(spark, path).qualified_path()
    manifest = read_manifest(spark, path)
    schema = _RECORD_SCHEMA + ", payload binary" * with_payloads
    batch_schema = arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, n_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for page in _read_file(location, entry):
                pages.append(page)
                n_bytes += page["payload_bytes"] + _HEADER_BYTES
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, batch_schema)
                    pages, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, batch_schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, schema
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild `page_id`, `url` and `html` from `read_warc` output, resolving each revisit to its response's payload."""
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").selectExpr(
        "page_id", "url", "refers_to_record AS record_id"
    )
    restored = salted_join(
        revisits, responses.select("record_id", "payload"), ["record_id"], "inner"
    )
    return union_all([responses, restored]).selectExpr(
        "page_id", "url", "CAST(payload AS string) AS html"
    )
