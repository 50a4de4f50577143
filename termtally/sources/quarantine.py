"""Rows that a job cannot use are never dropped silently: they are stored beside its output, or they fail it."""

import logging
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.sources.tables import write_parquet

log = logging.getLogger(__name__)

_EXAMPLE_LENGTH = 300


def rejected_path(folder: str, reason: str, batch: str | None = None) -> str:
    """Where a job keeps the rows that it set aside: within its output, under a name that readers skip."""
    return f"{folder}/_rejected/{reason}" + (
        "" if batch is None else f"-{quote(batch, safe='')}"
    )


@dataclass(frozen=True)
class ValidationResult:
    """An input split into the usable ``rows`` and those ``rejected`` for one ``reason``."""

    rows: DataFrame
    rejected: DataFrame
    reason: str

    @classmethod
    def split(cls, rows: DataFrame, usable: Column, reason: str) -> Self:
        return cls(rows.filter(usable), rows.filter(~usable), reason)

    def check(self, strict: bool) -> Self:
        """In strict mode, fail if any row is rejected. Jobs call this before they write anything."""
        example = self.rejected.first() if strict else None
        if example is not None:
            raise InvalidInputError(
                f"found {self.reason.replace('_', ' ')}, such as {example!r:.{_EXAMPLE_LENGTH}}"
            )
        return self

    def quarantine(self, folder: str, batch: str | None = None) -> Self:
        """Store the rejected rows under ``folder``, apart from those of other batches, and warn if there are any."""
        path = rejected_path(folder, self.reason, batch)
        written = Observation()
        stored = write_parquet(
            self.rejected.observe(written, F.count("*").alias("n")),
            path,
            "rejected_rows",
        )
        if written.get["n"]:
            log.warning(
                "set aside %d %s in %s",
                written.get["n"],
                self.reason.replace("_", " "),
                path,
            )
        return replace(self, rejected=stored)
