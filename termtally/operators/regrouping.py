"""Rename, merge and retire (drop) classes. A model consists only of counts, so the training corpus is not needed."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.functions.numeric import constant
from termtally.joins import broadcast_if_few_rows
from termtally.operators.counting import add_counts
from termtally.sources.tables import create_literal_df

# Maps each label to its new label, or to None to retire the class.
type ClassMapping = Mapping[str, str | None] | Iterable[tuple[str, str | None]]


def _resolve_mapping(mapping: ClassMapping) -> dict[str, str | None]:
    resolved = {}
    for label, target in mapping.items() if isinstance(mapping, Mapping) else mapping:
        if not label or target == "":
            raise InvalidInputError(
                f"the mapping of {label!r} to {target!r} lacks a class name"
            )
        if resolved.setdefault(label, target) != target:
            conflict = " and ".join(
                "retired" if name is None else repr(name)
                for name in (resolved[label], target)
            )
            raise InvalidInputError(
                f"the mapping gives the class {label!r} two outcomes: {conflict}"
            )
    return resolved


def parse_mapping(text: str) -> dict[str, str | None]:
    """Parse tab-separated lines of old and new labels. A line with one label retires it; empty lines are skipped."""
    lines = [line.split("\t") for line in text.replace("\r", "\n").split("\n") if line]
    if malformed := [fields for fields in lines if len(fields) > 2]:
        raise InvalidInputError(
            f"the mapping's line for {malformed[0][0]!r} has more than one tab"
        )
    return _resolve_mapping((label, next(iter(rest), None)) for label, *rest in lines)


def regroup_classes(counts: DataFrame, mapping: ClassMapping) -> DataFrame:
    """Apply ``mapping`` to a count table. This is equivalent to retraining on relabelled documents.

    The mapping is not transitive, so two classes can swap labels. Counts mapped to the same label are summed, and
    those of retired classes are dropped. Unmapped classes are kept, and entries for unknown classes are ignored.
    Conflicting entries for the same class raise an error.
    """
    entries = F.explode(
        constant(_resolve_mapping(mapping), "map<string, string>")
    ).alias("label", "outcome")
    lookup = create_literal_df(counts.sparkSession, entries).withColumn(
        "is_retired", F.col("outcome").isNull()
    )
    retained = counts.join(broadcast_if_few_rows(lookup), "label", "left").filter(
        ~F.col("is_retired").eqNullSafe(True)
    )
    return add_counts(
        retained.select(F.coalesce("outcome", "label").alias("label"), "term", "n")
    )
