"""A journal of delivery attempts, written to shared storage as soon as each attempt completes.

Like `handler`, this module runs on the executors and imports nothing else from the package.
"""

import json
from collections.abc import Iterator
from contextlib import suppress
from mmap import mmap
from threading import Lock
from uuid import uuid4

from pyarrow.fs import FileSelector, FileSystem

_BLOCK_BYTES = 1 << 18


class Journal:
    """A per-task log, stored as JSON Lines in a directory shared by all attempts of the task.

    On a mounted file system, entries are written to a memory-mapped file. They survive a process
    crash like regular writes, but avoid system calls, each of which would wake all waiting threads.
    On other file systems data is visible only after a file is closed, so each entry gets a file.
    """

    def __init__(self, uri: str):
        self._file_system, self._folder = FileSystem.from_uri(uri)
        self._can_map = self._file_system.type_name == "local"
        self._lock = Lock()
        self._file = self._block = None

    def earlier_notes(self) -> Iterator[dict]:
        """Yield the entries written by previous task attempts, skipping truncated lines."""
        for file_info in self._file_system.get_file_info(
            FileSelector(self._folder, True)
        ):
            with self._file_system.open_input_stream(file_info.path) as stream:
                for line in filter(None, stream.read().splitlines()):
                    with suppress(ValueError):
                        yield json.loads(line)

    def write(self, note: str) -> None:
        """Synchronously append a serialized JSON object to the journal."""
        line = f"{note}\n".encode()
        while self._can_map:
            if (block := self._block) is not None:
                try:
                    block.write(line)
                    return
                except ValueError:
                    # The block is full, or another thread just closed it for that reason.
                    pass
            with self._lock:
                if block is self._block:
                    self._map_block(len(line))
        with self._file_system.open_output_stream(self._new_path()) as stream:
            stream.write(line)

    def close(self) -> None:
        """Truncate the trailing newline padding and close the current file."""
        with self._lock:
            if self._block is not None:
                # Reading consumes the remaining space atomically, so a late write cannot use it.
                with self._block as block:
                    unused_bytes = len(block.read())
                self._file.truncate(self._file.tell() - unused_bytes)
            if self._file is not None:
                self._file.close()
            self._file = self._block = None

    def _map_block(self, min_bytes: int) -> None:
        """Preallocate and memory-map a block of newline padding.

        Readers skip the blank lines, and preallocating makes a full disk raise here.
        """
        self._file = self._file or open(self._new_path(), "x+b")
        previous_block, self._block = self._block, None
        if previous_block is not None:
            previous_block.close()
        offset = self._file.tell()
        size = (min_bytes // _BLOCK_BYTES + 1) * _BLOCK_BYTES
        self._file.write(b"\n" * size)
        self._file.flush()
        try:
            self._block = mmap(self._file.fileno(), size, offset=offset)
        except OSError:
            self._can_map = False

    def _new_path(self) -> str:
        self._file_system.create_dir(self._folder)
        return f"{self._folder}/{uuid4().hex}.json"
