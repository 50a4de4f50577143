"""Corpora laid out as ``<root>/.../<class>/<file>``, stored on a file system or in a table of files.

A file is labelled with its parent directory's name and identified by its path, so files with the same name stay
distinct. Files with a hidden path segment below the root are excluded.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import StorageError
from termtally.functions.paths import file_name, is_hidden, parent_name
from termtally.functions.text import split_lines
from termtally.sources import schemas
from termtally.sources.file_sets import FileSet, FileTable
from termtally.sources.filesystem import Location
from termtally.sources.stores import StoredTree
from termtally.sources.tables import (
    read_validated,
    require_columns,
    repartition_if_small,
)
from termtally.sources.trees import MountedTree


def with_path_labels(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``label`` (the parent directory name) and ``doc_name`` (the file name)."""
    return df.withColumns({"label": parent_name(path), "doc_name": file_name(path)})


def build_manifest(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``n_bytes`` and ``content_sha256``, which can be used to verify a copy of the files."""
    manifest_cols = {
        "n_bytes": F.octet_length("content").cast("bigint"),
        "content_sha256": F.sha2("content", 256),
    }
    return files.withColumns(manifest_cols).drop("content")


@dataclass(frozen=True)
class Corpus:
    """The labelled files of a ``file_set``, with ``prefix`` prepended to their paths."""

    file_set: FileSet
    prefix: str = ""

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        folder: str = "",
        repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Self:
        """Create a corpus from a ``(path, content)`` table, optionally filtered to paths under ``folder``.

        Prefer this for corpora that are read more than once, because a directory tree reopens every file on each read.
        ``repartition`` can distribute the contents across more tasks.
        """
        require_columns(table, {"path": "string", "content": "binary"})
        prefix = folder.strip("/") + "/" if folder else ""
        files_df = table.filter(F.col("path").startswith(prefix)) if prefix else table
        hidden = is_hidden(F.substr("path", F.lit(len(prefix) + 1)))
        visible_df = files_df.filter(~hidden).select("path", "content")
        return cls(
            FileTable(
                visible_df.select("path"),
                files_df.filter(hidden).select("path"),
                repartition(visible_df),
            )
        )

    @classmethod
    def from_tree(
        cls, spark: SparkSession, folder: str, with_root: bool = True
    ) -> Self:
        """Create a corpus from a directory tree on a mounted file system or any store that the session can access.

        Paths start with the root's name, as in ``train/sport/1.txt``, or are relative to it if ``with_root`` is false.
        """
        location = Location(spark, folder)
        if not location.exists() or location.is_file():
            raise StorageError(f"{folder} is not a folder")
        tree = (MountedTree if location.absolute().startswith("file:") else StoredTree)(
            spark, folder
        )
        return cls(
            tree,
            (
                location.absolute().rstrip("/").rpartition("/")[2] + "/"
                if with_root
                else ""
            ),
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        files_table: str | None = None,
        with_root: bool = True,
    ) -> Self:
        """Open ``folder`` on the file system, or within the Parquet table at ``files_table`` if one is given."""
        if files_table is None:
            return cls.from_tree(spark, folder, with_root)
        table = read_validated(spark, files_table, schemas.FILES)
        return cls.from_table(
            table, folder, lambda df: repartition_if_small(df, files_table, ["path"])
        )

    @property
    def paths(self) -> DataFrame:
        """The ``path`` of every file, taken from the listing without opening any."""
        return self._prefixed(self.file_set.paths)

    @property
    def hidden_paths(self) -> DataFrame:
        """The ``path`` of every hidden file excluded from the corpus."""
        return self._prefixed(self.file_set.hidden_paths)

    def names(self) -> DataFrame:
        """Return ``path, label, doc_name`` for each file, including empty ones. Files are opened but not read."""
        return self._labelled(self.file_set.readable())

    def files(self) -> DataFrame:
        """Return ``path, label, doc_name, content`` with the raw bytes of each file, including empty ones."""
        return self._labelled(self.file_set.contents(), "content")

    def texts(self) -> DataFrame:
        """Return ``path, label, doc_name, text`` with the decoded text of each file."""
        return self._labelled(self.file_set.texts(), "text")

    def passages(self) -> DataFrame:
        """Return ``path, label, doc_name, text`` with one or more decoded, line-aligned chunks per file, unordered.

        A large file in a directory tree is never loaded as one row, and is split across tasks unless it is compressed.
        """
        return self._labelled(self.file_set.passages(), "text")

    def lines(self) -> DataFrame:
        """Return ``path, label, doc_name, line`` for each line, including blank ones. Supports files of any size."""
        return self.passages().select(
            "path", "label", "doc_name", F.explode(split_lines("text")).alias("line")
        )

    def piecewise(self, transform: Callable[[Self], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each chunk of the corpus and union the results. Each file is in exactly one chunk.

        Only a large tree in a remote store has multiple chunks. These are materialized as they are read, so run
        transformations that reduce the data here to materialize their output rather than a copy of the corpus.
        """
        return self.file_set.piecewise(
            lambda chunk: transform(replace(self, file_set=chunk))
        )

    def _prefixed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("path", F.concat(F.lit(self.prefix), "path"))
            if self.prefix
            else df
        )

    def _labelled(self, df: DataFrame, *columns: str) -> DataFrame:
        return with_path_labels(self._prefixed(df)).select(
            "path", "label", "doc_name", *columns
        )
