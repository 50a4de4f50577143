"""Detect and collapse periodic runs (consecutively repeated word sequences), common in spam and degenerate generations.

Detection is map-only and needs no shuffle. See :mod:`termtally.llm.diagonals` for the search algorithm.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.diagonals import find_runs
from termtally.llm.rows import keyed_texts, text_or_empty
from termtally.llm.tasks import Columns, map_texts, text_column
from termtally.llm.words import Words, to_binary_array, concat_text_bytes
from termtally.sources.tables import require_columns

MIN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "doc_id bigint, n_words int, runs array<struct<start: int, length: int, period: int>>, collapsed string"


def _find_runs_and_keep_mask(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs from :func:`~termtally.llm.diagonals.find_runs` and a word mask that is False for repeats."""
    runs = find_runs(words.vocabulary()[1], words.firsts, min_words)
    n_bounds = len(words.bounds)
    text_indices, starts, lengths, periods = runs.T
    offsets = words.firsts[text_indices] + starts
    deltas = np.bincount(offsets + periods, minlength=n_bounds) - np.bincount(
        offsets + lengths, minlength=n_bounds
    )
    return runs, np.cumsum(deltas)[:-1] == 0


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> list[bytes]:
    """Join the words selected by ``keep_mask`` with single spaces, returning one value per text."""
    content, bounds = concat_text_bytes(
        to_binary_array(words.content, words.bounds).filter(keep_mask)
    )
    first_word_indices = np.searchsorted(np.flatnonzero(keep_mask), words.firsts)
    return Words(content, bounds, first_word_indices, words.origins[keep_mask]).texts()


def _find_runs_in_batch(min_words: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.split(batch["text"])
    runs, keep_mask = _find_runs_and_keep_mask(words, min_words)
    text_indices, *fields = runs.T
    structs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    runs_by_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(batch) + 1)), structs
    )
    yield batch["doc_id"], words.counts, runs_by_text, _join_kept_words(
        words, keep_mask
    )


def _remove_repeats(min_words: int, batch: pa.RecordBatch) -> pa.Array:
    """Remove each run's repeated words and their leading whitespace, leaving the rest of the text unchanged."""
    words, (content, offsets) = Words.split(batch["text"]), concat_text_bytes(
        batch["text"]
    )
    _, keep_mask = _find_runs_and_keep_mask(words, min_words)
    word_ends = np.concatenate(
        [[0], offsets[words.owners()] + words.origins + np.diff(words.bounds) - 1]
    )
    kept_bytes, _ = concat_text_bytes(
        to_binary_array(content, np.append(word_ends, len(content))).filter(
            np.append(keep_mask, True)
        )
    )
    n_bytes_removed = np.concatenate([[0], np.cumsum(np.diff(word_ends) * ~keep_mask)])
    return to_binary_array(kept_bytes, offsets - n_bytes_removed[words.firsts])


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the periodic runs in each document and return ``doc_id, n_words, runs, collapsed``.

    Words are split on ASCII whitespace, compared verbatim and indexed from 0. A run is a maximal word sequence that
    repeats with a minimal ``period`` and spans at least two periods and ``min_words`` words. ``runs`` lists the
    ``start``, ``length`` and ``period`` of every run, including nested and overlapping ones, sorted by start and
    period. ``collapsed`` drops the words after the first period of each run and joins the rest with single spaces.

    There is no limit on text or period length. Null or blank text yields no words, no runs and an empty ``collapsed``.
    Rows are processed independently, so duplicate rows get the same result and null ids pass through. Other columns
    are ignored, and empty input returns no rows.
    """
    return map_texts(
        keyed_texts(docs).select("doc.doc_id", "text"),
        partial(_find_runs_in_batch, min_words),
        _RESULT_SCHEMA,
    )


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rewrite ``text`` to contain only the words :func:`find_periodic_runs` keeps, preserving all rows and columns.

    Formatting is preserved so the output can feed line deduplication or training: each repeated word is removed with
    its leading whitespace, and all other whitespace is retained. Null, empty and run-free texts are unchanged. Rows of
    any length are processed independently, so duplicate rows get the same result. Empty input returns no rows.
    """
    require_columns(docs, {"text": None})
    collapsed_text = text_column(
        docs.sparkSession,
        partial(_remove_repeats, min_words),
        "string",
        text=text_or_empty(),
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), collapsed_text))


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each row of :func:`find_periodic_runs` output, for ranking documents and comparing results.

    Returns ``doc_id`` and ``n_runs``, plus the longest run's ``start, length, period`` and ``exponent_milli``
    (``1000 * length // period``). Ties are broken by smallest start, then period, and all four are null if there are no
    runs. ``runs_sha256`` hashes one ``start,length,period`` line per run, and ``collapsed_sha256`` the collapsed text.
    """

    def longest_first_key(run: Column) -> Column:
        return F.struct(
            (-run["length"]).alias("brevity"),
            run["start"],
            run["period"],
            run.alias("run"),
        )

    longest_run = F.array_min(F.transform("runs", longest_first_key))["run"]
    start, length, period = (
        F.col(f"longest.{name}").cast("bigint") for name in _RUN_FIELDS
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *(run[name] for name in _RUN_FIELDS)),
    )
    return runs_df.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
