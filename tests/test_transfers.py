"""Tests for streaming, resumable downloads using mock servers with synthetic files and failures."""

import hashlib
import io
import os
import tracemalloc
from http.client import HTTPResponse
from pathlib import Path
from unittest.mock import Mock
from urllib.request import OpenerDirector

import pytest
from pyarrow.fs import LocalFileSystem

from gleanery.plans import inbox
from gleanery.sources.folders import PIECE_BYTES
from gleanery.sources.saved_parts import DownloadPartStore
from gleanery.sources.transfers import (
    FileResponse,
    RetryPolicy,
    http_file_transport,
    download_file,
)
from tests.comparing import assert_same_rows

NO_DELAY_RETRY_POLICY = RetryPolicy(attempts=3, first_pause=0)
CONTENT = b"\xef\xbb\xbfa,b\r\n\xff" * 10


@pytest.fixture
def land(tmp_path):
    """Provide a helper that downloads a file and returns its metadata and the output files."""

    def run(transport):
        destination = (LocalFileSystem(), str(tmp_path), "copy")
        result = download_file(
            transport, "https://files.example/f", *destination, NO_DELAY_RETRY_POLICY
        )
        return result, {path.name: path for path in tmp_path.iterdir()}

    return run


def stream_then_disconnect(content, max_bytes):
    yield content[:max_bytes]
    if max_bytes < len(content):
        raise ConnectionResetError("closed halfway")


def test_memory_usage_is_independent_of_file_size(land):
    chunk, num_chunks = bytes(range(256)) * 4096, 200

    def transport(url, offset):
        def iter_chunks():
            yield from [chunk] * min(num_chunks - offset // len(chunk), 150)
            if not offset:
                raise TimeoutError("silence")

        return FileResponse(iter_chunks(), offset)

    tracemalloc.start()
    result, files = land(transport)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected_hash = hashlib.sha256()
    for _ in range(num_chunks):
        expected_hash.update(chunk)
    assert peak < 4 * PIECE_BYTES and files["copy"].stat().st_size == num_chunks * len(
        chunk
    )
    assert (result["resumed_at"], result["sha256"]) == (
        150 * len(chunk),
        expected_hash.hexdigest(),
    )


@pytest.mark.parametrize(
    "transport, resumed_at",
    [
        (lambda url, offset: FileResponse([b"", CONTENT]), None),
        (
            lambda url, offset: FileResponse(
                stream_then_disconnect(CONTENT[offset:], 1), offset
            ),
            1,
        ),
        (
            lambda url, offset: FileResponse(
                stream_then_disconnect(CONTENT, offset + 40)
            ),
            40,
        ),
        (
            lambda url, offset: FileResponse(
                [CONTENT[offset : offset + 25]], offset, size=len(CONTENT)
            ),
            25,
        ),
    ],
    ids=["whole", "a byte at a time", "offset ignored", "ends early in silence"],
)
def test_download_retries_while_making_progress(land, transport, resumed_at):
    result, files = land(transport)
    assert result["resumed_at"] == resumed_at and files["copy"].read_bytes() == CONTENT


@pytest.mark.parametrize(
    "deliver, failure, calls",
    [
        (lambda offset: FileResponse(status=404), "http", 1),
        (lambda offset: FileResponse(status=503), "http", 3),
        (
            lambda offset: FileResponse(stream_then_disconnect(CONTENT, 9)),
            "transport",
            4,
        ),
        (
            lambda offset: FileResponse(stream_then_disconnect(CONTENT, 9), 2 * offset),
            "transport",
            4,
        ),
        (
            lambda offset: FileResponse(
                stream_then_disconnect(CONTENT[offset:], 9), offset, version=str(offset)
            ),
            "changed",
            6,
        ),
    ],
)
def test_failed_download_leaves_no_files(land, deliver, failure, calls):
    transport = Mock(side_effect=lambda url, offset: deliver(offset))
    result, files = land(transport)
    assert (result["failure"], transport.call_count, files) == (failure, calls, {})


def test_download_restarts_when_file_version_changes(land):
    responses = [FileResponse(stream_then_disconnect(b"old text", 4), version="1")]
    responses += [
        FileResponse([b"words"], 4, version="2"),
        FileResponse([b"new words"], version="2"),
    ]
    _, files = land(Mock(side_effect=responses))
    assert files["copy"].read_bytes() == b"new words"


def test_truncated_response_resumes_with_range_request(land, monkeypatch):
    responses_by_range = {
        None: b"200 OK\r\nETag: x\r\nContent-Length: 10\r\n\r\n0123",
        "bytes=4-": b"206 Partial\r\nETag: x\r\nContent-Range: bytes 4-9/10\r\n\r\n456789",
    }

    def fake_open(_, request, timeout):
        raw = io.BytesIO(b"HTTP/1.1 " + responses_by_range[request.get_header("Range")])
        response = HTTPResponse(Mock(makefile=lambda mode: raw))
        response.begin()
        return response

    monkeypatch.setattr(OpenerDirector, "open", fake_open)
    result, files = land(http_file_transport())
    assert (result["resumed_at"], files["copy"].read_bytes()) == (4, b"0123456789")


def test_downloads_preserve_bytes_and_rerun_skips_completed_files(
    spark, tables, output, tmp_path
):
    request_log = tmp_path / "asked.txt"
    content = CONTENT

    def transport(url, offset):
        def iter_chunks():
            yield content[offset:7]
            if url == "cut" or not offset:
                raise ConnectionError("closed halfway")
            yield content[7:]

        if not offset:
            with request_log.open("a") as file:
                file.write(url + "\n")
        return FileResponse(iter_chunks(), offset, status=404 if url == "gone" else 200)

    keys = {
        "good": "d/a.csv",
        "later": "d/a.csv",
        "gone": "d/b",
        "cut": "d/old",
        "out": "../x",
    }
    source = tables(
        downloads=[{"url": url, "object_key": key} for url, key in keys.items()] * 2
    )
    Path(output, "d").mkdir(parents=True)
    Path(output, "d/old").write_bytes(b"earlier")
    failures = [None, "duplicate_key", "http", "transport", "unsafe_key"]
    options = {
        "transport": transport,
        "patience": NO_DELAY_RETRY_POLICY,
        "concurrency": 2,
        "chunk_size": 2,
    }
    for _ in range(2):
        manifest_df = inbox.download_files(spark, source, output, **options)
        assert_same_rows(manifest_df["url", "failure"], zip(keys, failures))
        assert manifest_df.agg({"resumed_at": "sum"}).first()[0] == 7
        output_files = {
            path.name: path.read_bytes() for path in Path(output, "d").iterdir()
        }
        assert output_files == {"a.csv": content, "old": b"earlier"}
    assert sorted(request_log.read_text().split()) == [
        "cut",
        "cut",
        "gone",
        "gone",
        "good",
    ]


@pytest.fixture
def land_in_parts(tmp_path):
    """Provide a helper that downloads `content` in parts and returns the requested offsets.

    The mock server stops sending at byte offset `until`.
    """

    def run(content, until, version="1", size=None):
        def fake_transport(url, offset):
            def iter_chunks():
                yield from (
                    content[start : start + 5] for start in range(offset, until, 5)
                )
                if until < len(content):
                    raise TimeoutError("silence")

            return FileResponse(iter_chunks(), offset, size, version)

        transport = Mock(side_effect=fake_transport)
        destination = (LocalFileSystem(), str(tmp_path), "copy")
        part_store = DownloadPartStore(
            LocalFileSystem(), f"{tmp_path}/parts", "copy", part_bytes=20
        )
        download_file(
            transport,
            "https://files.example/f",
            *destination,
            RetryPolicy(2, 0),
            part_store,
        )
        return [call.args[1] for call in transport.call_args_list]

    return run


@pytest.mark.parametrize("size", [None, 100])
@pytest.mark.parametrize(
    "until, saved", [(0, 0), (20, 0), (25, 20), (65, 60), (95, 80)]
)
def test_download_resumes_from_saved_parts(land_in_parts, tmp_path, size, until, saved):
    content = bytes(range(100))
    land_in_parts(content, until, size=size)
    saved_parts = set(tmp_path.glob("parts/*"))
    assert not (tmp_path / "copy").exists()
    assert land_in_parts(content, 100, size=size) == [saved]
    assert (tmp_path / "copy").read_bytes() == content and set(
        tmp_path.glob("parts/*")
    ) == saved_parts


@pytest.mark.parametrize("length", [0, 5, 20, 40, 45])
def test_uninterrupted_download_leaves_no_part_files(land_in_parts, tmp_path, length):
    assert land_in_parts(CONTENT[:length], length) == [0]
    assert (tmp_path / "copy").read_bytes() == CONTENT[:length]
    assert not list(tmp_path.glob("parts/*"))


def test_stale_and_corrupt_parts_are_ignored(land_in_parts, tmp_path):
    old_content = bytes(100)
    new_content = bytes(range(100))
    land_in_parts(old_content, 95)
    assert land_in_parts(new_content, 25, version="2")[:2] == [80, 0]
    assert land_in_parts(new_content, 100, version="2") == [20]
    assert (tmp_path / "copy").read_bytes() == new_content

    # Simulate corruption of the saved parts.
    for part in tmp_path.glob("parts/*"):
        if part.suffix != ".json":
            part.write_bytes(b"?" * 20)
    assert land_in_parts(new_content, 100, version="2") == [0]
    assert (tmp_path / "copy").read_bytes() == new_content


def test_worker_crash_loses_only_the_in_progress_part(spark, tables, output, tmp_path):
    content = bytes(range(100))

    def transport(url, offset):
        def iter_chunks():
            for start in range(offset, 100, 10):
                if start == 70 and not offset:
                    os._exit(1)
                yield content[start : start + 10]

        return FileResponse(iter_chunks(), offset)

    source = tables(downloads=[{"url": "large", "object_key": "d/large"}])
    options = {
        "transport": transport,
        "parts_folder": f"{tmp_path}/parts",
        "part_bytes": 30,
    }
    with pytest.raises(Exception, match="Python worker"):
        inbox.download_files(spark, source, output, concurrency=1, **options)
    manifest_df = inbox.download_files(spark, source, output, concurrency=1, **options)
    assert manifest_df["resumed_at", "sha256"].collect() == [
        (60, hashlib.sha256(content).hexdigest())
    ]
