"""Checkpoint large downloads in shared storage until they complete, so they can be resumed.

Object stores don't support appends, so the data is stored as part files. A part is committed once
its manifest, a small JSON file named after the part's offset, has been published.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import chain

from pyarrow.fs import FileSystem

from gleanery.sources.folders import PIECE_BYTES, drafted

PART_BYTES = 256 * 2**20


class DownloadPartStore:
    """Store the parts of the download `name` in `folder`. Single-part downloads leave no parts.

    `origin` holds metadata about the source file and is empty when there are no saved parts.
    """

    def __init__(
        self,
        file_system: FileSystem,
        folder: str,
        name: str,
        part_bytes: int = PART_BYTES,
    ):
        self.file_system = file_system
        self.folder = folder
        self.name = name
        self.part_bytes = part_bytes
        self._made: list[str] = []
        self.start_afresh()
        if first_manifest := self._receipt(0):
            self.series = first_manifest["series"]
            self.origin = first_manifest["origin"]

    def start_afresh(self) -> None:
        """Start a new series, so existing parts are ignored and never mixed with new ones."""
        self.series, self.origin = uuid.uuid4().hex, {}

    def replay(self) -> Iterator[bytes]:
        """Yield the saved bytes up to the first gap. A missing or corrupt part raises `OSError`."""
        offset = 0
        while (
            self.origin
            and (receipt := self._receipt(offset)).get("series") == self.series
        ):
            digest = hashlib.sha256()
            with self.file_system.open_input_file(
                f"{self.folder}/{receipt['file']}"
            ) as part:
                while chunk := part.read(PIECE_BYTES):
                    digest.update(chunk)
                    offset += len(chunk)
                    yield chunk
            if digest.hexdigest() != receipt["sha256"]:
                raise OSError(f"the saved part {receipt['file']} is damaged")

    def record(
        self, chunks: Iterator[bytes], offset: int, get_origin: Callable[[], dict]
    ) -> Iterator[bytes]:
        """Yield the non-empty `chunks` that start at `offset`, saving them as parts.

        The last part gets no manifest, so a resumed download must contact the server again and can
        detect whether the source file has changed.
        """
        buffer, buffered_bytes = [], 0
        while buffered_bytes <= min(PIECE_BYTES, self.part_bytes) and (
            chunk := next(chunks, None)
        ):
            buffer.append(chunk)
            buffered_bytes += len(chunk)
        total_size = (
            offset + buffered_bytes if chunk is None else get_origin().get("size")
        )
        chunks = chain(buffer, chunks)
        if total_size is not None and total_size - offset <= self.part_bytes:
            yield from chunks
            return
        self.file_system.create_dir(self.folder)
        chunk = next(chunks)
        while chunk:
            file_name = f"{self.name}-{uuid.uuid4().hex}"
            digest = hashlib.sha256()
            start = offset
            self._made.append(path := f"{self.folder}/{file_name}")
            with self.file_system.open_output_stream(path, compression=None) as part:
                while chunk and offset - start < self.part_bytes:
                    part.write(chunk)
                    digest.update(chunk)
                    offset += len(chunk)
                    yield chunk
                    chunk = next(chunks, None)
            if chunk:
                self._publish(
                    start,
                    file=file_name,
                    sha256=digest.hexdigest(),
                    origin=get_origin(),
                )

    def release(self) -> None:
        """Delete only the parts and manifests written by this instance."""
        while self._made:
            with suppress(OSError):
                self.file_system.delete_file(self._made.pop())

    def _receipt(self, offset: int) -> dict:
        try:
            with self.file_system.open_input_file(self._receipt_path(offset)) as stream:
                return json.loads(stream.read())
        except (FileNotFoundError, ValueError):
            return {}

    def _publish(self, offset: int, **metadata) -> None:
        path = self._receipt_path(offset)
        with drafted(self.file_system, path) as temp_path:
            with self.file_system.open_output_stream(
                temp_path, compression=None
            ) as stream:
                stream.write(json.dumps({"series": self.series, **metadata}).encode())
        self._made.append(path)

    def _receipt_path(self, offset: int) -> str:
        return f"{self.folder}/{self.name}-{offset}.json"
