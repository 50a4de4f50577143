"""Chunked listing and reading of a directory tree in HDFS, an object store or any other Hadoop file system.

Only Spark's built-in readers have the session's credentials and endpoints, and they hold every path of a scan in one
process. The paginated listing is therefore written to a table in chunks, and jobs process and persist their output
chunk by chunk. No process holds more than a few chunks, regardless of the number of files.

Readers make a metadata request for every input path. To reduce these requests, chunks keep a folder's files together
where possible, and scans pass the folder path instead of the individual file paths.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, batched

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.paths import is_hidden, relative_path
from termtally.sources.file_sets import FileSet
from termtally.sources.filesystem import Location, escape_glob, list_scanned_paths
from termtally.sources.local_files import PASSAGE_BYTES
from termtally.sources.scratch import new_scratch_path

FILES_PER_CHUNK_SETTING = "spark.termtally.filesPerPiece"
IGNORE_LOCALITY_SETTING = "spark.sql.sources.ignoreDataLocality"

_DEFAULT_FILES_PER_CHUNK = 50_000
_MAX_CONCURRENT_CHUNKS = 4
_MAX_CONCURRENT_OPENS = 32
_LISTING_SCHEMA = "path string, n_bytes bigint"

# Suffix of files that Hadoop is still uploading. Spark's readers skip these files.
_UPLOAD_SUFFIX = "._COPYING_"
# Extensions other than .gz that Spark's text reader would decompress, although these files must be read as is.
_CODEC_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)


def _create_listing_df(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    columns = {
        "path": pa.array(list(sizes), pa.string()),
        "n_bytes": pa.array(list(sizes.values()), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _is_read_by_line(path: str, n_bytes: int) -> bool:
    if path.endswith(".gz"):
        return n_bytes > 0
    return n_bytes > PASSAGE_BYTES and not path.lower().endswith(_CODEC_SUFFIXES)


def _ancestor_folders(path: str) -> list[str]:
    """Return the folders from the root (an empty string) to the file's parent. All but the root end with a slash."""
    return list(accumulate((f"{name}/" for name in path.split("/")[:-1]), initial=""))


def chunk_listing(
    files: Iterable[tuple[str, int]], max_files: int
) -> Iterator[dict[str, int]]:
    """Split a listing into chunks of at most ``max_files`` files.

    A full chunk carries its last folder over to the next chunk, unless that would leave it empty.
    """
    if max_files < 1:
        raise ValueError("a piece must hold at least one file")
    buffer = []
    for path, n_bytes in files:
        buffer.append((path, n_bytes))
        if len(buffer) == max_files:
            folder = _ancestor_folders(path)[-1]
            end = (
                sum(not buffered_path.startswith(folder) for buffered_path, _ in buffer)
                or max_files
            )
            yield dict(buffer[:end])
            buffer = buffer[end:]
    if buffer:
        yield dict(buffer)


def find_covering_paths(included: Iterable[str], excluded: Iterable[str]) -> set[str]:
    """Return the smallest set of folders and files that covers all ``included`` files and no ``excluded`` files."""
    blocked = {folder for path in excluded for folder in _ancestor_folders(path)}
    return {
        next(
            (folder for folder in _ancestor_folders(path) if folder not in blocked),
            path,
        )
        for path in included
    }


class _FileChunk(FileSet):
    """A set of non-hidden files small enough to pass to a Spark reader. ``sizes`` maps each path to its size in bytes.

    Any folder that contains both files in this chunk and excluded files must contain one of the ``neighbours``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        sizes: Mapping[str, int],
        neighbours: Sequence[str],
    ):
        self._spark = spark
        self._root = root
        self._sizes = sizes
        self._neighbours = neighbours
        self._filled = {path for path, n_bytes in sizes.items() if n_bytes}
        files = _create_listing_df(spark, sizes)
        self._empty = files.filter(F.col("n_bytes") == 0).select("path")
        self.paths = files.select("path")
        self.hidden_paths = self.paths.limit(0)

    def contents(self) -> DataFrame:
        empty_files = self._empty.withColumn("content", F.lit(b""))
        return (
            self._files(self._filled).select("path", "content").union(empty_files)
            if self._filled
            else empty_files
        )

    def passages(self) -> DataFrame:
        """Read each small file as one passage, and large or gzipped files line by line.

        Large uncompressed files are split across tasks.
        """
        by_line_paths = {
            path
            for path, n_bytes in self._sizes.items()
            if _is_read_by_line(path, n_bytes)
        }
        if not by_line_paths:
            return self.texts()
        sizes = {**self._sizes, **dict.fromkeys(by_line_paths, 0)}
        whole_texts = _FileChunk(
            self._spark, self._root, sizes, [*self._neighbours, *by_line_paths]
        ).texts()
        # Decode the URI once per file instead of once per line. The content column is pruned, so this reads no files.
        path_lookup = F.broadcast(self._files(by_line_paths).select("address", "path"))
        lines = (
            self._scan("text", by_line_paths)
            .select("address", "value")
            .join(path_lookup, "address")
        )
        return whole_texts.union(
            lines.select("path", F.concat(F.make_valid_utf8("value"), F.lit("\n")))
        )

    def _files(self, paths: set[str]) -> DataFrame:
        """Read ``address, path, content``, skipping files listed as empty even if they have since been written to."""
        return self._scan("binaryFile", paths).join(
            F.broadcast(self._empty), "path", "left_anti"
        )

    def _scan(self, file_format: str, paths: set[str]) -> DataFrame:
        df = self._load_by_folder(file_format, paths)
        file_uri = F.col("_metadata.file_path")
        if df is None:
            df = self._load(file_format, paths)
        return df.withColumns(
            {
                "address": file_uri,
                "path": relative_path(file_uri, self._root.path().rstrip("/")),
            }
        )

    def _load_by_folder(self, file_format: str, paths: set[str]) -> DataFrame | None:
        """Load by folder path. Return None if that may be slower, or files were added or removed since the listing."""
        # On ViewFs, Spark may look up the block locations and owners of a folder's files sequentially. For individual
        # file paths, the executors run these lookups in parallel.
        uses_locality = self._spark.conf.get(IGNORE_LOCALITY_SETTING).lower() != "true"
        if uses_locality and self._root.absolute().startswith("viewfs:"):
            return None
        df = self._load(
            file_format,
            find_covering_paths(paths, [*self._neighbours, *(self._filled - paths)]),
        )
        prefix = self._root.path().rstrip("/") + "/"
        scanned_paths = {path.removeprefix(prefix) for path in list_scanned_paths(df)}
        return df if paths <= scanned_paths <= self._sizes.keys() else None

    def _load(self, file_format: str, paths: Iterable[str]) -> DataFrame:
        reader = self._spark.read.format(file_format).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        root = self._root.absolute().rstrip("/")
        # recursiveFileLookup disables partition discovery for folders named like a=b.
        return reader.load(
            [escape_glob(f"{root}/{path}") for path in sorted(paths)],
            recursiveFileLookup=True,
        )


class StoredTree(FileSet):
    """All files under a folder accessible to the session, listed at construction. Paths are relative to the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark, folder)
        self._listing_folder = new_scratch_path(spark, "listing")
        self._n_pieces = 0
        # The files listed just before and after each chunk. A folder that crosses a chunk boundary contains one of them.
        self._neighbours: dict[int, list[str]] = defaultdict(list)
        files = (
            (path, n_bytes)
            for path, n_bytes in self._root.walk()
            if not path.endswith(_UPLOAD_SUFFIX)
        )
        for chunk in chunk_listing(
            files,
            int(spark.conf.get(FILES_PER_CHUNK_SETTING, str(_DEFAULT_FILES_PER_CHUNK))),
        ):
            self._add_piece(chunk)
        if not self._n_pieces:
            self._add_piece({})
        listing = spark.read.schema(_LISTING_SCHEMA).parquet(
            self._listing_folder, recursiveFileLookup=True
        )
        self.paths = listing.filter(~is_hidden("path")).select("path")
        self.hidden_paths = listing.filter(is_hidden("path")).select("path")

    def contents(self) -> DataFrame:
        return self.piecewise(_FileChunk.contents)

    def passages(self) -> DataFrame:
        return self.piecewise(_FileChunk.passages)

    def readable(self) -> DataFrame:
        """Check that the files are readable and return their paths.

        Spark's readers cannot open a file without reading it, so this makes concurrent calls to the file system instead.
        """
        with ThreadPoolExecutor(_MAX_CONCURRENT_OPENS) as pool:
            for chunk_id in range(self._n_pieces):
                list(pool.map(self._root.require_readable, self._sizes(chunk_id)))
        return self.paths

    def piecewise(self, transform: Callable[[FileSet], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each chunk. A single chunk stays lazy; multiple chunks are eagerly written to Parquet."""
        spark = self._spark
        folder = new_scratch_path(self._spark, "pieces")
        first_df = transform(self._piece(0))
        if self._n_pieces == 1:
            return first_df

        def write_chunk(chunk_id: int) -> None:
            df = transform(self._piece(chunk_id)) if chunk_id else first_df
            df.write.parquet(f"{folder}/{chunk_id}")

        # Concurrent chunks keep the executors busy during query planning. Threads inherit the caller's job group.
        with ThreadPoolExecutor(_MAX_CONCURRENT_CHUNKS) as pool:
            for chunk_ids in batched(range(self._n_pieces), _MAX_CONCURRENT_CHUNKS**2):
                for future in [
                    pool.submit(inheritable_thread_target(spark)(write_chunk), i)
                    for i in chunk_ids
                ]:
                    future.result()
        return spark.read.schema(first_df.schema).parquet(
            folder, recursiveFileLookup=True
        )

    def _add_piece(self, sizes: Mapping[str, int]) -> None:
        _create_listing_df(self._spark, sizes).coalesce(1).write.parquet(
            f"{self._listing_folder}/{self._n_pieces}"
        )
        paths = list(sizes)
        self._neighbours[self._n_pieces - 1] += paths[:1]
        self._neighbours[self._n_pieces + 1] += paths[-1:]
        self._n_pieces += 1

    def _piece(self, chunk_id: int) -> _FileChunk:
        return _FileChunk(
            self._spark, self._root, self._sizes(chunk_id), self._neighbours[chunk_id]
        )

    def _sizes(self, chunk_id: int) -> dict[str, int]:
        listing = self._spark.read.schema(_LISTING_SCHEMA).parquet(
            f"{self._listing_folder}/{chunk_id}"
        )
        return dict(listing.filter(~is_hidden("path")).collect())
