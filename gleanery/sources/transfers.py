"""Chunked, resumable downloads for files of any size.

Only a few chunks of a file are in memory at a time, and files are never stored in table columns.
"""

import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.request import Request

from pyarrow.fs import FileSystem

from gleanery.operators.calls import format_error
from gleanery.sources.folders import PIECE_BYTES, write_verified
from gleanery.sources.http import RETRYABLE_STATUSES, open_response
from gleanery.sources.saved_parts import DownloadPartStore


class FileResponse(NamedTuple):
    """A server response: a `status` and the file's chunks (`pieces`) from byte offset `start`.

    When provided, the total file `size` is used to detect truncated transfers, and `version` to
    detect a file that changed between transfers.
    """

    pieces: Iterable[bytes] = ()
    start: int = 0
    size: int | None = None
    version: str | None = None
    status: int = 200


# Requests a URL from a byte offset. Both the call and iterating over the chunks may raise.
FileTransport = Callable[[str, int], FileResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings. A download fails after `attempts` consecutive transfers with no new bytes.

    Retries use exponential backoff, starting at `first_pause` seconds and doubling each time.
    """

    attempts: int = 3
    first_pause: float = 1.0


class _DownloadError(Exception):
    """A download failure. Its arguments are the failure type and the error message."""


def http_file_transport(timeout: float = 120.0) -> FileTransport:
    """Return a transport for HTTP range requests that time out after `timeout` idle seconds."""

    def fetch(url: str, offset: int) -> FileResponse:
        request = Request(url, headers={"Range": f"bytes={offset}-"} if offset else {})
        response = open_response(request, timeout, follow=True)
        headers = response.headers
        if response.status not in (200, 206):
            response.close()
            return FileResponse(status=response.status)

        def iter_chunks() -> Iterator[bytes]:
            with response:
                yield from iter(partial(response.read1, PIECE_BYTES), b"")

        start = "0"
        size = headers.get("Content-Length", "")
        if response.status == 206:
            start, size = re.match(
                r"bytes (\d+)-\d+/(.*)", headers["Content-Range"]
            ).groups()
        version = headers["ETag"] or headers["Last-Modified"]
        return FileResponse(
            iter_chunks(), int(start), int(size) if size.isdigit() else None, version
        )

    return fetch


def download_file(
    transport: FileTransport,
    url: str,
    file_system: FileSystem,
    root: str,
    key: str,
    patience: RetryPolicy = RetryPolicy(),
    part_store: DownloadPartStore | None = None,
) -> dict:
    """Download a URL to `root/key` and return its `resumed_at`, `n_bytes` and `sha256`.

    On failure, nothing is left under `root`, and the result has an `error` and a `failure` type:
    `http` for an error status, `transport` for transfers that made no progress, `changed` for a
    file that changed on every restart, or the reason the key is invalid. With `part_store`, the
    download resumes where an earlier one stopped, even if that process was killed.
    """
    for _ in range(patience.attempts):
        download = _ResumableDownload(transport, url, patience)
        try:
            chunks = download.through(part_store) if part_store else download
            result = write_verified(file_system, root, key, chunks)
            if part_store:
                part_store.release()
            return {
                **result,
                "error": result.get("failure"),
                "resumed_at": download.resumed_at,
            }
        except _DownloadError as exc:
            failure, error = exc.args
        if failure != "changed":
            break
        if part_store:
            part_store.start_afresh()
    return {"failure": failure, "error": error}


class _ResumableDownload:
    """Yields a URL's chunks in order, resuming after connection failures without repeating bytes."""

    def __init__(self, transport: FileTransport, url: str, patience: RetryPolicy):
        self.transport = transport
        self.url = url
        self.patience = patience
        self.received, self.resumed_at = 0, None
        self.first = FileResponse()

    def through(self, part_store: DownloadPartStore) -> Iterator[bytes]:
        """Yield the chunks saved in `part_store`, then download, save and yield the rest."""
        try:
            for chunk in part_store.replay():
                self.received += len(chunk)
                yield chunk
        except OSError as exc:
            raise _DownloadError("changed", format_error(exc)) from exc
        self.first, self.resumed_at = (
            FileResponse(**part_store.origin),
            self.received or None,
        )
        yield from part_store.record(iter(self), self.received, self._origin)

    def _origin(self) -> dict:
        return {"size": self.first.size, "version": self.first.version}

    def __iter__(self) -> Iterator[bytes]:
        stalled_attempts = 0
        while True:
            start_offset, failure = self.received, "transport"
            try:
                response = self.transport(self.url, self.received)
                if response.status == 200:
                    yield from self._new_pieces(response)
                    return
                failure, error = "http", f"HTTP {response.status}"
                if response.status not in RETRYABLE_STATUSES:
                    raise _DownloadError(failure, error)
            except _DownloadError:
                raise
            except Exception as exc:
                error = format_error(exc)
            stalled_attempts = (
                stalled_attempts + 1 if self.received == start_offset else 0
            )
            if stalled_attempts >= self.patience.attempts:
                raise _DownloadError(failure, error)
            if stalled_attempts:
                time.sleep(self.patience.first_pause * 2 ** (stalled_attempts - 1))
            if self.resumed_at is None:
                self.resumed_at = self.received

    def _new_pieces(self, response: FileResponse) -> Iterator[bytes]:
        """Yield only bytes not yet received, since a server may ignore the requested offset."""
        if not self.received:
            self.first = response
        sizes = {self.first.size, response.size} - {None}
        if len(sizes) > 1 or response.version != self.first.version:
            raise _DownloadError("changed", "the file changed between two transfers")
        if response.start > self.received:
            raise ConnectionError(
                f"the transfer starts at {response.start}, not {self.received}"
            )
        end = response.start
        for chunk in response.pieces:
            end += len(chunk)
            if end > self.received:
                yield chunk[self.received - end :]
                self.received = end
        if sizes - {end} or end < self.received:
            raise ConnectionError(f"the transfer ended at byte {end}")
