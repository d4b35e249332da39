import base64
import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest

from cartilha.llm import warc, warc_format
from tests.llm.corpus import frame, generate_words, count_rows_by

SCHEMA = "page_id long, url string, html string"
OPTIONS = warc.ArchiveOptions(shard_bytes=25_000, max_file_bytes=4000)
# Synthetic pages. Page 72 attempts header injection through both its URL and its content.
PAGES = [
    *(
        (n, f"https://example.org/{n}", " ".join(generate_words(n % 40, 120)))
        for n in range(-5, 60)
    ),
    (70, None, None),
    (71, "", ""),
    (72, "https://example.org/a b\r\nWARC-Type: revisit", "é😀\r\n\r\nWARC/1.1\r\n"),
    (73, "https://example.org/long", " ".join(generate_words(1, 50_000))),
    *[(74, "https://example.org/same", "one row many times")] * 30,
    (74, "https://example.org/same", "the same id with another page"),
    (None, "https://example.org/no-id", "one row many times"),
]


def read_archive_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def read_archived_pages(spark, archive_dir: Path) -> list:
    return warc.resolve_revisits(warc.read_warc(spark, str(archive_dir))).collect()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    warc.write_warc(frame(spark, PAGES, SCHEMA), str(archive_dir), OPTIONS)
    return archive_dir


def test_pages_round_trip_with_duplicates_as_revisits_of_first_occurrence(
    spark, archive
):
    expected, first_id_by_payload = Counter(), {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected[
            page_id,
            payload,
            len(payload),
            digest,
            record_type,
            first_id_by_payload.get(payload),
        ] += 1
        first_id_by_payload.setdefault(payload, page_id)
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    records = read_archived_pages(spark, archive)
    assert count_rows_by(records, *columns) == expected
    assert len({record.record_id for record in records}) == len(PAGES)


def test_files_are_sorted_rotated_by_size_and_listed_in_manifest(spark, archive):
    manifest = sorted(warc.read_manifest(spark, str(archive)).collect())
    files = read_archive_bytes(archive)
    assert [entry.file for entry in manifest] == list(files) and not list(
        archive.glob("*.open")
    )
    assert {"shard-00000-00001.warc.gz", "shard-00002-00000.warc.gz"} <= set(files)
    page_ids = []
    for entry in manifest:
        data = files[entry.file]
        warcinfo, *records = warc_format.read_records(io.BytesIO(gzip.decompress(data)))
        assert (entry.bytes, entry.sha256) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        assert (warcinfo.fields["warc-filename"], len(records)) == (
            entry.file,
            entry.records,
        )
        assert entry.bytes <= OPTIONS.max_file_bytes or entry.records == 1
        page_ids += [record.fields.get("page-id") for record in records]
    assert page_ids == [None if page[0] is None else str(page[0]) for page in PAGES]


def test_failed_write_is_not_committed_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch, without_broadcasts
):
    def raise_interrupted(*_):
        raise InterruptedError

    pages = frame(spark, PAGES[::-1], SCHEMA).repartition(5)
    monkeypatch.setattr(warc, "MIN_HOT_COPIES", 10)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warc, "map_batches", raise_interrupted)
        warc.write_warc(pages, str(tmp_path), OPTIONS)
    assert list(tmp_path.glob("*.open")) and not read_archive_bytes(tmp_path)
    with pytest.raises(FileNotFoundError):
        warc.read_warc(spark, str(tmp_path))

    warc.write_warc(pages, str(tmp_path), OPTIONS)
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, str(tmp_path))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    pages = frame(spark, rows, SCHEMA)
    warc.write_warc(pages, str(tmp_path), warc.ArchiveOptions(min_revisit_bytes=3))
    revisits = [
        row
        for row in read_archived_pages(spark, tmp_path)
        if row.record_type == "revisit"
    ]
    assert count_rows_by(revisits, "page_id", "refers_to") == {(3, 2): 1}


# Simulate corruption by truncating the record or altering its payload.
@pytest.mark.parametrize(
    "damage", [lambda raw: raw[:-6], lambda raw: raw.replace(b"xy", b"yx")]
)
def test_rejects_corrupt_record(damage):
    record = gzip.decompress(
        warc_format.build_compressed_record({"WARC-Type": "resource"}, b"xyz", 6)
    )
    with pytest.raises(ValueError):
        list(warc_format.read_records(io.BytesIO(damage(record))))


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_warc(frame(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert read_archived_pages(spark, tmp_path) == []
