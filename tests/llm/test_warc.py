"""Test the WARC writer on synthetic pages: round trips, revisit records, file rollover, determinism and commits."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from starloom.llm.queries import round_trip_warc
from starloom.llm.warc import read_warc, restore_pages, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, fail_first_task_attempts, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(5)
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *(generate_text(rng, 150) for _ in range(80)),
        *["<p>hot</p>"] * 50,
    ]
    rng.shuffle(bodies)
    return [
        (7 * i - 20, f"http://example.com/{i % 9}", body)
        for i, body in enumerate(bodies)
    ]


def write_small_warc_files(pages_df, output_dir):
    return write_warc(
        pages_df, str(output_dir), file_bytes=6000, shard_bytes=100_000
    ).collect()


def read_file_contents(directory):
    return {
        file.name: file.read_bytes() for file in directory.iterdir() if file.is_file()
    }


def test_records_have_payload_digest_and_revisits_refer_to_max_page_id(
    spark, pages, tmp_path
):
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    max_id_by_html = {html or "": page_id for page_id, _, html in pages}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert (
        sorted(row[:5] for row in round_trip_warc(spark, str(tmp_path)).collect())
        == expected
    )


def test_files_are_sorted_roll_over_by_size_and_round_trip(spark, pages, tmp_path):
    manifest = sorted(
        write_small_warc_files(spark.createDataFrame(pages, PAGES_SCHEMA), tmp_path)
    )
    files = read_file_contents(tmp_path)
    assert {entry.file: entry.n_bytes for entry in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert (
        max(entry.shard for entry in manifest) > 1
        and max(entry.part for entry in manifest) > 1
    )
    assert all(entry.n_bytes <= 6000 for entry in manifest)
    decompressed = b"".join(gzip.decompress(files[entry.file]) for entry in manifest)
    assert [
        int(match) for match in re.findall(rb"\nWARC-Page-ID: (\S+)", decompressed)
    ] == [page[0] for page in pages]
    restored = restore_pages(read_warc(spark, str(tmp_path))).collect()
    assert sorted(restored) == [
        (page_id, url, html or "") for page_id, url, html in pages
    ]


def test_output_is_identical_after_repartitioning_and_resuming(spark, pages, tmp_path):
    baseline_dir = tmp_path / "whole"
    resumed_dir = tmp_path / "resumed here"
    write_small_warc_files(spark.createDataFrame(pages, PAGES_SCHEMA), baseline_dir)
    resumed_dir.mkdir()
    for name, data in list(read_file_contents(baseline_dir).items())[:3]:
        (resumed_dir / name).write_bytes(data)
    write_small_warc_files(
        spark.createDataFrame(pages[::-1], PAGES_SCHEMA).repartition(3), resumed_dir
    )
    assert read_file_contents(resumed_dir) == read_file_contents(baseline_dir)
    with pytest.raises(FileExistsError):
        write_small_warc_files(spark.createDataFrame(pages, PAGES_SCHEMA), baseline_dir)


def test_writes_are_idempotent_across_task_retries(spark, pages, tmp_path, monkeypatch):
    write_small_warc_files(
        spark.createDataFrame(pages, PAGES_SCHEMA), tmp_path / "unbroken"
    )
    fail_first_task_attempts(spark, monkeypatch)
    write_small_warc_files(
        spark.createDataFrame(pages, PAGES_SCHEMA), tmp_path / "retried"
    )
    assert read_file_contents(tmp_path / "retried") == read_file_contents(
        tmp_path / "unbroken"
    )


def test_handles_edge_case_rows_and_small_payloads(spark, tmp_path):
    rows = [
        (1, None, "long"),
        (1, None, "long"),
        (None, "a b\r\nX: y", "long"),
        (2, "é", "s"),
        (3, "", "s"),
    ]
    edge_case_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "0 AS place", "0 AS payload", "0 AS shard"
    )
    write_warc(edge_case_df, str(tmp_path), min_revisit_bytes=4)
    records = (
        read_warc(spark, str(tmp_path)).select("page_id", "url", "refers_to").collect()
    )
    expected = [
        (1, "about:blank", None),
        (None, "a%20b%0D%0AX:%20y", 1),
        (2, "%C3%A9", None),
        (3, "about:blank", None),
    ]
    assert Counter(records) == Counter(expected)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_small_warc_files(spark.createDataFrame([], PAGES_SCHEMA), tmp_path) == []
    )
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_read_fails_on_truncated_file(spark, tmp_path):
    [entry] = write_small_warc_files(
        spark.createDataFrame([(1, "u", "page")], PAGES_SCHEMA), tmp_path
    )
    (tmp_path / entry.file).write_bytes(read_file_contents(tmp_path)[entry.file][:-9])
    with pytest.raises(PythonException, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()
