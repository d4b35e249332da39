"""Write pages to sharded WARC archives that are byte-for-byte reproducible.

Tasks access files through ``pyarrow.fs``, so the folder may be on a shared disk, on HDFS or in
an object store that Arrow supports.
"""

import gzip
import hashlib
import io
import math
import re
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import warc_format
from cartilha.llm.arrays import (
    MEGABYTE,
    Columns,
    map_batches,
    rebatch,
    make_table_builder,
)
from cartilha.llm.documents import long_column, text_column
from cartilha.operators.duplicates import replicate_rows
from cartilha.operators.frames import deduplicate_with_counts, alias_columns, union_all
from cartilha.operators.joins import HOT_KEY_MIN_FRACTION, look_up
from cartilha.operators.ordering import add_running_totals
from cartilha.sources import files
from cartilha.sources.scratch import materialize

MANIFEST = "manifest"
MANIFEST_COLUMNS = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_COLUMNS = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "payload_digest string, payload_bytes long, refers_to_record string, payload binary"
)
# Limits the list of shard boundaries, which is embedded in the query plan.
MAX_SHARDS = 20_000
HEADER_BYTES = 500
BATCH_BYTES = 2 * MEGABYTE
# Rows with fewer duplicates than this do not cause significant task skew.
MIN_HOT_COPIES = 1000


class ArchiveOptions(NamedTuple):
    """Writer options. ``shard_bytes`` is an uncompressed size, ``max_file_bytes`` a compressed one.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. Pages have no timestamp,
    so all records are dated ``captured_at``.
    """

    shard_bytes: int = 32 * MEGABYTE
    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    captured_at: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_warc(
    pages: DataFrame, folder: str, options: ArchiveOptions = ArchiveOptions()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Records are sorted by id across and within shards. The first record with a given payload is a
    response and its duplicates are revisits. Files are staged under temporary names, renamed once
    every shard is written, and then listed in the manifest, which commits the archive. A failed run
    is safe to retry; a folder that already has a manifest raises FileExistsError.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Null ids sort last.
    Rows with the same id, even exact duplicates, are written as separate records. A record over the
    file size limit gets its own file. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    manifest_path = files.join(folder, MANIFEST)
    if files.is_write_complete(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds an archive")
    files.make_folder(spark, folder)
    uri = files.qualify_path(spark, folder)

    keyed_pages = _add_digest_and_sort_key(pages)
    distinct_pages = materialize(deduplicate_with_counts(keyed_pages.drop("payload")))
    records = materialize(
        _add_revisit_references(distinct_pages, options.min_revisit_bytes)
    )
    boundaries = _compute_shard_boundaries(records, options.shard_bytes)
    # A payload sorts just before its record, so payloads are shuffled once and never joined.
    sorted_rows = (
        union_all([records, _select_payloads_by_key(keyed_pages, distinct_pages)])
        .withColumn("shard", _find_shard_index(boundaries, F.col("key")))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("key", F.isnull("payload"))
    )
    run_id = files.unique_name()
    schema = f"{MANIFEST_COLUMNS}, draft string"
    build_table = make_table_builder(schema)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch(batches, BATCH_BYTES)
            for row in pa.table(batch).to_pylist()
        )
        attempt = f"{run_id}-{TaskContext.get().taskAttemptId()}"
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for entry in _write_shard(
                uri, shard, attempt, _compress_records(shard_rows, options), options
            ):
                yield from build_table(
                    {name: [value] for name, value in entry.items()}
                ).to_batches()

    # Spark keeps the output of one attempt per task, so only that attempt's files are published.
    staged_files = materialize(sorted_rows.mapInArrow(write_partition, schema))
    published_files = map_batches(
        staged_files, lambda entries: _publish(uri, entries), MANIFEST_COLUMNS
    )
    published_files.write.mode("append").json(manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest_path = files.join(folder, MANIFEST)
    if not files.is_write_complete(spark, manifest_path):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(MANIFEST_COLUMNS).json(manifest_path).distinct()


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive's response and revisit records, streaming each file.

    Every digest is verified against the bytes read. A revisit's payload and length are null.
    """
    uri = files.qualify_path(spark, folder)
    build_table = make_table_builder(RECORD_COLUMNS)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            for rows in _read_file(uri, name, with_payloads):
                yield from build_table(
                    {key: [row[key] for row in rows] for key in rows[0]}
                ).to_batches()

    file_names = read_manifest(spark, folder).select("file")
    return file_names.repartition(file_names.count() or 1).mapInArrow(
        read_partition, RECORD_COLUMNS
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response for the payload, length and page id (as ``refers_to``)."""
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.select(
        *alias_columns(refers_to_record=F.col("record_id"), refers_to=F.col("page_id")),
        *("payload_bytes", "payload"),
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload")
    join_keys = ["refers_to_record"]
    referenced_originals = look_up(
        originals,
        materialize(revisits.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    return union_all(
        [responses, look_up(revisits, materialize(referenced_originals), join_keys)]
    )


def _add_digest_and_sort_key(pages: DataFrame) -> DataFrame:
    """Add each page's payload, digest and a string ``key`` that sorts by id, then content hash."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        long_column("page_id"),
        text_column("url"),
        *alias_columns(
            payload=payload, digest=F.sha1(payload), payload_bytes=F.length(payload)
        ),
        # SHA-1 collisions can be crafted, so a second hash must match for payloads to be equal.
        F.xxhash64(payload).alias("second_hash"),
    )
    unsigned_id_hex = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    content_hash = F.hex(F.xxhash64(F.isnull("url"), "url", "digest", "second_hash"))
    sort_key = F.concat(
        F.coalesce(unsigned_id_hex, F.lit("~")), F.lpad(content_hash, 16, "0")
    )
    return hashed_pages.withColumn("key", sort_key)


def _add_revisit_references(
    distinct_pages: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return one row per record, with the key and URL of the response it revisits, if any."""
    hash_columns = ["digest", "second_hash"]
    first_occurrences = (
        distinct_pages.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*hash_columns)
        .agg(
            *alias_columns(
                first=F.min(F.struct("key", "url")), records=F.sum("_copies")
            )
        )
        .filter("records > 1")
    )
    joined = replicate_rows(
        look_up(distinct_pages, materialize(first_occurrences), hash_columns), "_copies"
    )
    suffix = F.when(F.col("copy") > 0, F.lpad(F.hex("copy"), 16, "0")).otherwise("")
    key = F.concat("key", suffix)
    original = F.when(F.col("first.key") != key, F.col("first"))
    return joined.select(
        "page_id",
        "url",
        "digest",
        "payload_bytes",
        *alias_columns(key=key, original=original),
    )


def _select_payloads_by_key(
    keyed_pages: DataFrame, distinct_pages: DataFrame
) -> DataFrame:
    """Return payloads by key, deduplicating hot keys (at most 200) to avoid shuffle skew."""
    total_rows = distinct_pages.agg(F.sum("_copies")).first()[0] or 0
    hot_pages = distinct_pages.filter(
        F.col("_copies") > max(HOT_KEY_MIN_FRACTION * total_rows, MIN_HOT_COPIES)
    )
    is_hot_key = F.col("key").isin(
        [key for (key,) in hot_pages.select("key").collect()]
    )
    payloads = keyed_pages.select("key", "payload")
    return payloads.filter(~is_hot_key).union(payloads.filter(is_hot_key).distinct())


def _compute_shard_boundaries(records: DataFrame, shard_bytes: int) -> list[str]:
    """Return the start key of each shard after the first, using exact running totals, not sampling."""
    record_sizes = records.select(
        "key", (F.col("payload_bytes") + HEADER_BYTES).alias("size")
    )
    total_bytes = record_sizes.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
    single_group = record_sizes.withColumn("all", F.lit(0))
    running_totals = add_running_totals(
        single_group, ["all"], ["key"], {"reached": F.col("size")}
    )
    shard = F.floor((F.col("reached") - F.col("size")) / shard_bytes)
    return sorted(
        key for _, key in running_totals.groupBy(shard).agg(F.min("key")).collect()
    )[1:]


def _find_shard_index(boundaries: list[str], key: Column) -> Column:
    """Count the sorted boundaries less than or equal to ``key``, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    steps = F.lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, rank + step - 1) <= key, rank + step
        ).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)


def _compress_records(
    rows: Iterable[dict], options: ArchiveOptions
) -> Iterator[tuple[int, bytes]]:
    """Yield the page id and compressed bytes of each record in a shard."""
    payload = b""
    for row in rows:
        if row["payload"] is not None:
            payload = row["payload"]
            continue
        original = row["original"]
        block = warc_format.build_http_header(row["payload_bytes"])
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": warc_format.record_id(row["key"]),
            "WARC-Date": options.captured_at,
            "WARC-Target-URI": warc_format.sanitize_target_uri(row["url"]),
            "WARC-Payload-Digest": warc_format.format_digest(
                bytes.fromhex(row["digest"])
            ),
            "Content-Type": "application/http; msgtype=response",
            warc_format.PAGE_ID_FIELD: row["page_id"],
        }
        if original:
            fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
            fields["WARC-Refers-To"] = warc_format.record_id(original["key"])
            fields["WARC-Refers-To-Target-URI"] = warc_format.sanitize_target_uri(
                original["url"]
            )
            fields["WARC-Refers-To-Date"] = options.captured_at
        else:
            block += payload
        record = warc_format.build_compressed_record(
            fields, block, options.compression_level
        )
        yield row["page_id"], record


def _write_shard(
    uri: str,
    shard: int,
    attempt: str,
    records: Iterator[tuple[int, bytes]],
    options: ArchiveOptions,
) -> Iterator[dict]:
    """Write a shard's files under temporary names and yield a manifest entry for each."""
    filesystem, folder = _resolve_filesystem(uri)
    pending = next(records, None)
    for name in (
        f"shard-{shard:05d}-{file_index:05d}.warc.gz" for file_index in count()
    ):
        if pending is None:
            return
        staging_name = f"_{name}.{attempt}.open"
        warcinfo = _build_warcinfo_record(name, options)
        checksum = hashlib.sha256(warcinfo)
        file_bytes = len(warcinfo)
        record_count = 0
        first_page_id = pending[0]
        with filesystem.open_output_stream(
            f"{folder}/{staging_name}", None, MEGABYTE
        ) as stream:
            stream.write(warcinfo)
            while pending and (
                not record_count
                or file_bytes + len(pending[1]) <= options.max_file_bytes
            ):
                last_page_id, record = pending
                stream.write(record)
                checksum.update(record)
                file_bytes, record_count, pending = (
                    file_bytes + len(record),
                    record_count + 1,
                    next(records, None),
                )
        yield {
            "file": name,
            "records": record_count,
            "bytes": file_bytes,
            "sha256": checksum.hexdigest(),
            "first_page_id": first_page_id,
            "last_page_id": last_page_id,
            "draft": staging_name,
        }


def _build_warcinfo_record(name: str, options: ArchiveOptions) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_format.record_id(f"{options.captured_at}/{name}"),
        "WARC-Date": options.captured_at,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: cartilha\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.build_compressed_record(fields, block, options.compression_level)


def _publish(uri: str, entries: Columns) -> Columns:
    """Move staged files to their final names, skipping any that an earlier task attempt moved."""
    filesystem, folder = _resolve_filesystem(uri)
    for entry in pa.table(entries).to_pylist():
        staging_path, final_path = (
            f"{folder}/{entry[name]}" for name in ("draft", "file")
        )
        if filesystem.get_file_info(staging_path).is_file:
            filesystem.move(staging_path, final_path)
        if filesystem.get_file_info(final_path).size != entry["bytes"]:
            raise OSError(
                f"{final_path} is missing or not of the size that was written"
            )
    return entries


def _read_file(uri: str, name: str, with_payloads: bool) -> Iterator[list[dict]]:
    """Yield a file's response and revisit records in batches of bounded size."""
    filesystem, folder = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with filesystem.open_input_stream(f"{folder}/{name}", None) as stream:
        decompressed = io.BufferedReader(gzip.GzipFile(fileobj=stream), MEGABYTE)
        for fields, payload in warc_format.read_records(decompressed):
            record_type, page_id = fields["warc-type"], fields.get(
                warc_format.PAGE_ID_FIELD.lower()
            )
            if record_type not in ("response", "revisit"):
                continue
            row = {
                "file": name,
                "record_id": fields["warc-record-id"],
                "record_type": record_type,
                "page_id": page_id and int(page_id),
                "url": fields["warc-target-uri"],
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                "payload_bytes": len(payload) if record_type == "response" else None,
                "refers_to_record": fields.get("warc-refers-to"),
                "payload": (
                    payload if with_payloads and record_type == "response" else None
                ),
            }
            rows.append(row)
            buffered_bytes += len(payload) + HEADER_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    if rows:
        yield rows


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
