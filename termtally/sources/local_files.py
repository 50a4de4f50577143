"""Executor-side functions that list and read a mounted file system in bounded memory.

These functions are serialized with the tasks, so they must not depend on the rest of the library.
"""

import codecs
import gzip
import io
import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa

PASSAGE_BYTES = 1 << 20

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


def _walk_entries(
    root: str, start: str, budget: int
) -> Iterator[tuple[str, bool, int]]:
    queue, n_seen = deque([start]), 0
    while queue and n_seen < budget:
        folder = queue.popleft()
        with os.scandir(f"{root}/{folder}") as entries:
            for entry in entries:
                n_seen += 1
                if not entry.is_dir():
                    yield folder + entry.name, False, (
                        entry.stat().st_size if entry.is_file() else 0
                    )
                elif n_seen < budget:
                    queue.append(f"{folder}{entry.name}/")
                else:
                    yield f"{folder}{entry.name}/", True, 0
    yield from ((folder, True, 0) for folder in queue)


def walk(
    root: str, budget: int, folders: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``path, is_folder, n_bytes`` for files under each folder and subfolders unvisited after ``budget`` entries.

    Entries are streamed in operating system order, so a flat directory of any size uses bounded memory.
    """
    for start in (path for batch in folders for path in batch["path"].to_pylist()):
        for entries in batched(
            _walk_entries(root, start, budget), min(budget, _ENTRIES_PER_BATCH)
        ):
            yield pa.record_batch(
                list(map(list, zip(*entries))), names=["path", "is_folder", "n_bytes"]
            )


def read_line_chunks(
    file: BinaryIO, start: int, end: int | None, n_bytes: int = PASSAGE_BYTES
) -> Iterator[bytes]:
    """Yield a byte range of a file in chunks of ``n_bytes``, each extended to the next line boundary.

    A range ends after the line containing offset ``end``, or at EOF. Unless ``start`` is 0, the line containing offset
    ``start`` is skipped because it belongs to the previous range.
    """
    # Latin-1 maps each byte to one character, and newline="" splits on LF, CRLF and CR without translating them.
    with io.TextIOWrapper(file, "latin-1", newline="") as reader:
        position = start
        if start:
            reader.seek(start)
            position += len(reader.readline(-1 if end is None else end + 1 - start))
        while end is None or position <= end:
            chunk = (
                reader.read(n_bytes if end is None else min(n_bytes, end - position))
                + reader.readline()
            )
            if not chunk:
                return
            position += len(chunk)
            yield chunk.encode("latin-1")


def _open(path: str) -> BinaryIO:
    if not os.path.isfile(path):
        raise FileNotFoundError(f"{path} is gone, a dangling link or no regular file")
    return open(path, "rb")


def _to_record_batches(rows: Iterable[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
    paths, contents, buffered_bytes = [], [], 0
    for path, content in rows:
        paths.append(path)
        contents.append(content)
        buffered_bytes += len(path) + len(content)
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch({"path": paths, "content": contents})
            paths, contents, buffered_bytes = [], [], 0
    if paths:
        yield pa.record_batch({"path": paths, "content": contents})


def read_files(
    root: str, n_bytes: int, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``path, content`` batches with the first ``n_bytes`` of each file, or the whole file if ``n_bytes`` is -1."""

    def read_file(path: str) -> tuple[str, bytes]:
        with _open(f"{root}/{path}") as file:
            return path, file.read(n_bytes)

    return _to_record_batches(
        read_file(path) for batch in files for path in batch["path"].to_pylist()
    )


def read_ranges(
    root: str, ranges: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``path, content`` batches with at least one line-aligned chunk per ``path, is_packed, start, end`` range.

    Gzip files are decompressed as a stream, and a byte order mark at the start of a file is stripped.
    """

    def read_range(
        path: str, is_packed: bool, start: int, end: int | None
    ) -> Iterator[tuple[str, bytes]]:
        with _open(f"{root}/{path}") as file:
            chunks = read_line_chunks(
                gzip.open(file) if is_packed else file, start, end
            )
            yield path, next(chunks, b"").removeprefix(
                b"" if start else codecs.BOM_UTF8
            )
            yield from ((path, chunk) for chunk in chunks)

    return _to_record_batches(
        chunk
        for batch in ranges
        for row in batch.to_pylist()
        for chunk in read_range(**row)
    )
