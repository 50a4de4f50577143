"""A storage-independent interface for reading sets of files as DataFrames.

Files with a hidden path segment are listed separately and never opened.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import decode_utf8, is_packed, decompress_content


class FileSet(ABC):
    """A set of files. ``paths`` lists the ``path`` of each visible file, and ``hidden_paths`` lists the hidden ones."""

    paths: DataFrame
    hidden_paths: DataFrame

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return ``path, content`` with the raw bytes of each file. An unreadable file is an error."""

    def readable(self) -> DataFrame:
        """Return ``paths`` without reading any content. A file that cannot be opened is an error."""
        return self.paths

    def texts(self) -> DataFrame:
        """Return ``path, text`` with each file's decoded text. Python workers start only if a file is compressed."""
        any_compressed = self.paths.filter(is_packed("path")).limit(1).count()
        content = (
            decompress_content("path", F.col("content"))
            if any_compressed
            else F.col("content")
        )
        return self.contents().select("path", decode_utf8(content).alias("text"))

    def passages(self) -> DataFrame:
        """Return ``path, text`` with one or more decoded, line-aligned chunks per file, unordered and possibly empty."""
        return self.texts()

    def piecewise(self, transform: Callable[["FileSet"], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each chunk of the file set and union the results. Each file is in exactly one chunk."""
        return transform(self)


class FileTable(FileSet):
    """A file set backed by a table with one row per file."""

    def __init__(self, paths: DataFrame, hidden_paths: DataFrame, contents: DataFrame):
        self.paths = paths
        self.hidden_paths = hidden_paths
        self._contents = contents

    def contents(self) -> DataFrame:
        return self._contents
