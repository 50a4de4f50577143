"""Metadata operations on any Hadoop-compatible file system. The data itself is only moved by Spark jobs."""

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from termtally.errors import StorageError

_OUTPUT_MARKER_PREFIX = "_output-"

# Name prefixes expected in an output directory. The matching checksum files have an extra leading dot.
_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "_rejected",
    _OUTPUT_MARKER_PREFIX,
)


def escape_glob(path: str) -> str:
    """Escape glob characters so that a Spark reader treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _as_strings(jvm: JVMView, array: JavaObject) -> list[str]:
    """Convert a JVM array to a list of strings, fetched as one joined string to avoid Py4J calls per element."""
    joined = getattr(jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []


def list_scanned_paths(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files as unescaped absolute paths, without scheme or authority."""
    return [
        unquote(urlsplit(uri).path)
        for uri in _as_strings(df.sparkSession._jvm, df._jdf.inputFiles())
    ]


class Location:
    """A file or directory, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the unescaped, fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def path(self) -> str:
        """Return the unescaped absolute path, without scheme or authority."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def resolved(self) -> str:
        """Return the fully qualified path, resolving symbolic links on a mounted file system."""
        return (
            f"file:{os.path.realpath(self.path())}"
            if self.absolute().startswith("file:")
            else self.absolute()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        return sorted(path.rpartition("/")[2] for path in _as_strings(self._jvm, paths))

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each file, in the order of the store's paginated listing.

        Files under the same directory are yielded consecutively.
        """

        def walk_directory(
            directory: JavaObject, prefix: str
        ) -> Iterator[tuple[str, int]]:
            # Unlike Hadoop's recursive listing, this does not fetch the block locations and owner of every file.
            entries = self._fs.listStatusIterator(directory)
            while entries.hasNext():
                entry = entries.next()
                path = entry.getPath()
                if entry.isDirectory():
                    yield from walk_directory(path, f"{prefix}{path.getName()}/")
                else:
                    yield prefix + path.getName(), entry.getLen()

        return walk_directory(self._path, "")

    def first_file(self) -> str | None:
        """Return this path if it is a file, otherwise the first non-hidden file under it, if any."""
        if self.is_file():
            return self.absolute()
        visible_paths = (
            path
            for path, _ in (self.walk() if self.exists() else ())
            if not re.search("(^|/)[._]", path)
        )
        return next((f"{self.absolute()}/{path}" for path in visible_paths), None)

    def require_readable(self, relative_path: str) -> None:
        """Raise ``StorageError`` if the given file under this directory cannot be opened. No content is read."""
        try:
            self._fs.open(self._new_path(self._path, f"./{relative_path}")).close()
        except Py4JJavaError as error:
            reason = error.java_exception.getMessage()
            raise StorageError(
                f"{self.absolute()}/{relative_path} cannot be opened: {reason}"
            ) from error

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        if not self._fs.rename(self._path, self._new_path(path)):
            raise StorageError(f"{self.absolute()} cannot be moved to {path}")

    def read_text(self) -> str:
        return self.read_bytes(self.size()).decode()

    def read_bytes(self, n_bytes: int) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


def require_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ``StorageError`` if the output path equals, contains or is inside any input path."""
    output_prefix = Location(spark, output).resolved().rstrip("/") + "/"
    for path in inputs:
        input_prefix = Location(spark, path).resolved().rstrip("/") + "/"
        if output_prefix.startswith(input_prefix) or input_prefix.startswith(
            output_prefix
        ):
            raise StorageError(
                f"{output} overlaps {path}, which is an input of this job, and will not be written"
            )


def write_output_marker(spark: SparkSession, path: str, kind: str) -> None:
    """Mark a directory as an output of ``kind``, allowing later outputs of the same kind to overwrite it."""
    Location(spark, f"{path}/{_OUTPUT_MARKER_PREFIX}{kind}").write_text("")


@contextmanager
def replacing(rows: DataFrame, path: str, kind: str) -> Iterator[None]:
    """Guard a block that overwrites ``path`` with ``rows``, so that a mistyped path cannot cause data loss.

    The directory must contain either no data or only a previous output of the same ``kind``, and must not be an input
    of ``rows``. The output marker is written after the block succeeds.
    """
    spark = rows.sparkSession
    location = Location(spark, path)
    if location.is_file():
        raise StorageError(f"{path} is a file, not an output folder")
    if names := [name for name in location.names() if name != "_temporary"]:
        unexpected_names = [
            name
            for name in names
            if not name.removeprefix(".").startswith(_OUTPUT_PREFIXES)
        ]
        if unexpected_names or _OUTPUT_MARKER_PREFIX + kind not in names:
            example = (unexpected_names or names)[-1]
            raise StorageError(
                f"{path} is no earlier output of {kind} and will not be replaced: it holds {example!r}"
            )
        input_file_by_dir = {
            uri.rpartition("/")[0]: unquote(uri) for uri in rows.inputFiles()
        }
        require_no_path_overlap(spark, path, input_file_by_dir.values())
    yield
    write_output_marker(spark, path, kind)
