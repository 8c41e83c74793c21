"""WARC archives: round trips, determinism and commits. Pages and damaged files are made up for the test."""

import gzip
import hashlib
import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from scanlane.llm import warc
from scanlane.llm.warc import read_archive, read_manifest, write_archive
from scanlane.llm.warc_records import RecordEncoder
from scanlane.operators.skew import HOT_KEY_SETTING
from tests.llm.corpus import sort_rows, generate_words, add_conflicting_columns
from tests.support import collect_sorted_rows

WARC_OPTIONS = {"file_bytes": 8_000, "min_ranges": 4}


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    bodies = [
        f"<p>{' '.join(generate_words(rng, rng.randrange(200)))}</p>"
        for _ in range(150)
    ]
    bodies += (
        [bodies[0]] * 60
        + ["é" * 50] * 2
        + ["x" * 99] * 2
        + [None, "", " ".join(generate_words(rng, 50_000))]
    )
    bodies += ["\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4] * 2
    rng.shuffle(bodies)
    pages = [
        (index - 9, f"https://example.org/{index}?q=1", body)
        for index, body in enumerate(bodies)
    ]
    return [*pages, *pages[:3], (None, None, pages[0][2]), (1_000, None, "y" * 100)]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(
        add_conflicting_columns(create_pages_df(spark, rows)), str(path), **WARC_OPTIONS
    )
    return path


def read_warc_files(path):
    return {
        file.name: file.read_bytes() for file in sorted(Path(path).glob("*.warc.gz"))
    }


def test_pages_round_trip_as_response_or_revisit_records(spark, rows, archive):
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = page_id not in (None, first_id) and len(payload) >= 100
        record_fields = (
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    result = read_archive(spark, str(archive)).toArrow()
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(result, *columns) == sort_rows(expected)
    assert len(set(result["record_id"].to_pylist())) == len(rows)


def test_files_are_sorted_size_limited_and_match_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = collect_sorted_rows(
        read_manifest(spark, str(archive)), "file", "n_bytes", "sha256", "n_records"
    )
    assert [row[:3] for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert all(
        size <= WARC_OPTIONS["file_bytes"] or n_records == 1
        for _, size, _, n_records in manifest
    )
    assert {file.name for file in archive.iterdir()} == {*files, "manifest"} and len(
        files
    ) > 12
    content = gzip.decompress(b"".join(files.values()))
    page_ids = [
        int(raw_id) for raw_id in re.findall(rb"\r\nWARC-Page-ID: (\S+)", content)
    ]
    assert page_ids == sorted(page_ids)
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", content))
    assert referenced_ids and referenced_ids <= set(
        re.findall(rb"response\r\nWARC-Record-ID: (\S+)", content)
    )


def test_output_is_byte_identical_regardless_of_input_order(
    spark, setting, rows, archive, output
):
    setting("spark.sql.shuffle.partitions", 3)
    setting(HOT_KEY_SETTING, 20)
    write_archive(
        create_pages_df(spark, rows[::-1]).repartition(5), output, **WARC_OPTIONS
    )
    assert read_warc_files(output) == read_warc_files(archive)


def test_write_is_atomic_and_never_overwrites_existing_archive(
    spark, rows, tmp_path, monkeypatch
):
    path = str(tmp_path / "archive")
    with monkeypatch.context() as patch:
        patch.setattr(warc, "MANIFEST", "file bigint")
        with pytest.raises(PythonException):
            write_archive(create_pages_df(spark, rows), path, min_ranges=1)
    assert not list(tmp_path.iterdir())
    write_archive(create_pages_df(spark, rows[:1]), path)
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, rows), path)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda content: content.replace(b"200 OK", b"201 OK"), "is damaged"),
        (
            lambda content: content[: content.rindex(b"WARC/1.1\r\nWARC-Type")],
            "its manifest says",
        ),
        (
            lambda content: content.replace(b"WARC-Date: ", b"WARC-Date: 1"),
            "checksum in its manifest",
        ),
    ],
)
def test_reading_corrupt_file_raises(spark, archive, output, damage, message):
    shutil.copytree(archive, output)
    file = min(Path(output).glob("*.warc.gz"))
    file.write_bytes(gzip.compress(damage(gzip.decompress(file.read_bytes()))))
    with pytest.raises(PythonException, match=message):
        read_archive(spark, output).collect()


def test_empty_input_writes_empty_archive(spark, output):
    assert write_archive(create_pages_df(spark, []), output).isEmpty()
    assert read_archive(spark, output).isEmpty()


def test_partial_file_from_killed_task_attempt_is_not_committed(
    spark, rows, archive, tmp_path, output, monkeypatch
):
    write_json = DataFrameWriter.json

    def generate_members_then_fail():
        yield 1, b"half a file"
        raise InterruptedError

    def write_json_after_killed_attempt(writer, path):
        staging_dir = Path(path.removeprefix("file:")).parent
        encoder = RecordEncoder("1970-01-01T00:00:00Z", 3)
        with pytest.raises(InterruptedError):
            list(
                warc._write_range(
                    warc._open_filesystem(staging_dir.as_uri()),
                    0,
                    generate_members_then_fail(),
                    encoder,
                    8_000,
                )
            )
        assert list(staging_dir.rglob("*.open"))
        write_json(writer, path)

    monkeypatch.setattr(DataFrameWriter, "json", write_json_after_killed_attempt)
    write_archive(create_pages_df(spark, rows), output, **WARC_OPTIONS)
    assert read_warc_files(output) == read_warc_files(archive) and not list(
        tmp_path.rglob("*.open")
    )
