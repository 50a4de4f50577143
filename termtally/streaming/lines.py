"""Streaming classification of files that arrive line by line."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termtally.errors import StorageError
from termtally.operators.documents import is_first_term_row, tokenize
from termtally.operators.model import CountModel
from termtally.operators.scoring import scorer_for
from termtally.operators.top_k import latest_per_key
from termtally.sources.filesystem import Location
from termtally.sources.scratch import new_scratch_path
from termtally.sources.tables import read_parquet
from termtally.streaming.base import StatefulJob

_FILES = "path string, n_lines bigint, n_terms bigint"
_SALTS_PER_LINE = 64
_SLOTS_PER_STATE_ROW = 64


def _require_same_model(model: CountModel, folder: str) -> None:
    """Save the model's per-class totals on the first run, and fail on restart if they differ."""
    totals = json.dumps(
        sorted(
            (c.label, c.n_docs, c.n_tokens, c.vocab_size) for c in model.classes.stats
        )
    )
    totals_file = Location(model.counts.sparkSession, f"{folder}/_model.json")
    if not totals_file.exists() or not totals_file.size():
        totals_file.write_text(totals)
    elif totals_file.read_text() != totals:
        raise StorageError(f"the running scores in {folder} come from another model")


class LineClassifier(StatefulJob):
    """Updates each file's prediction as ``(path, byte_offset, line)`` rows arrive, handling late and duplicate rows.

    Log scores are additive over terms, so the state holds only a running sum per file and class, and each batch adds
    the contribution of its new lines. Files are never reassembled or rescored, which also means the job must be
    resumed with the model it started with.
    """

    def __init__(self, model: CountModel, folder: str):
        schemas = (
            f"{_FILES}, evidence array<double>",
            f"{_FILES}, predicted string, log_score double",
        )
        super().__init__(model.counts.sparkSession, folder, *schemas)
        _require_same_model(model, folder)
        self._scorer = scorer_for(model)
        self._new_lines = new_scratch_path(self.spark, "lines")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        # Write the batch and read it back: deduplication state must be updated exactly once, and its session has no AQE.
        rows.write.mode("overwrite").parquet(self._new_lines)
        super().process(
            read_parquet(self.spark, self._new_lines, rows.schema), batch_id
        )

    def condense(self, rows: DataFrame) -> DataFrame:
        tokenized = tokenize(rows.withColumnRenamed("line", "text"), "path")
        count_exprs = {
            "n_lines": is_first_term_row().cast("int"),
            "n_terms": F.col("term").isNotNull().cast("int"),
        }
        return self._scorer.narrowed_to(tokenized).evidence(tokenized, count_exprs)

    def accumulate(self, condensed: DataFrame) -> DataFrame:
        """Maintain running sums per file, splitting large class sets across state rows to keep generated code small."""
        n_slots = max(len(self._scorer.labels), 1)
        slots_per_row = min(n_slots, _SLOTS_PER_STATE_ROW)
        first_slots = F.explode(
            F.sequence(F.lit(0), F.lit(n_slots - 1), F.lit(slots_per_row))
        )
        sums = F.array(
            *(
                F.sum(F.get("evidence", F.col("first_slot") + offset))
                for offset in range(slots_per_row)
            )
        )
        grouped = condensed.withColumn("first_slot", first_slots).groupBy(
            "path", "first_slot"
        )
        return grouped.agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_terms").alias("n_terms"),
            sums.alias("sums"),
        )

    def finish(self, changes: DataFrame) -> DataFrame:
        ordered_sums = F.sort_array(F.collect_list(F.struct("first_slot", "sums")))[
            "sums"
        ]
        evidence = F.array_compact(F.flatten(ordered_sums)).alias("evidence")
        return self._scorer.decide(
            changes.groupBy("path", "n_lines", "n_terms").agg(evidence)
        )

    def result(self) -> DataFrame:
        return latest_per_key(self.updates.read(), ["path"], "batch").drop("batch")

    def _writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        """Deduplicate lines before aggregation, with a salted first pass to avoid skew from heavily duplicated lines."""
        dedup_key = ["path", "byte_offset"]
        salt = F.spark_partition_id() % _SALTS_PER_LINE
        partially_deduped = (
            stream.withColumn("salt", salt)
            .dropDuplicates([*dedup_key, "salt"])
            .drop("salt")
        )
        return super()._writers(partially_deduped.dropDuplicates(dedup_key))
