"""End-to-end pipeline from training and test corpora to an evaluation report, in resumable stages.

Under the output folder, each stage writes tab-separated text to ``<stage>`` and Parquet to ``tables/<stage>``.
Downstream stages read the Parquet tables, because the text cannot distinguish documents with the same name.
``_progress.json`` lists the finished stages. A stage is removed from it before it starts and added once it completes,
so partial output is never read. The file also marks the folder as pipeline output: a non-empty folder without it is
rejected.
"""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from termtally.errors import InvalidInputError, StorageError
from termtally.operators.counting import class_doc_counts, count_table
from termtally.operators.documents import count_line_terms, prepare_documents, tokenize
from termtally.operators.evaluation import evaluation_report
from termtally.operators.model import CountModel
from termtally.operators.scoring import scorer_for
from termtally.sources import layouts
from termtally.sources.corpus import Corpus
from termtally.sources.filesystem import (
    Location,
    require_no_path_overlap,
    write_output_marker,
)
from termtally.sources.tables import read_parquet, write_parquet
from termtally.sources.text_files import write_lines

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    schema: str
    layout: layouts.Layout
    needs: tuple[str, ...] = ()


_COUNTING_STAGES = ("doc_counts", "term_counts")

STAGES = {
    "doc_counts": Stage("label string, n_docs bigint", layouts.DOC_COUNTS),
    "term_counts": Stage("label string, term string, n bigint", layouts.TERM_COUNTS),
    "documents": Stage(
        "path string, label string, doc_name string, n_terms bigint, terms string",
        layouts.DOCUMENTS,
    ),
    "predictions": Stage(
        "path string, label string, doc_name string, predicted string, log_score double",
        layouts.PREDICTIONS,
        needs=(*_COUNTING_STAGES, "documents"),
    ),
}


class StagedRun:
    """Trains on the ``train`` folder and classifies the ``test`` folder, read from the filesystem or ``files_table``.

    ``strict`` makes a class without terms an error instead of a warning. ``sort`` orders each text output by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        train: str,
        test: str,
        output: str,
        files_table: str | None = None,
        strict: bool = False,
        sort: bool = False,
    ):
        self._spark = spark
        self._inputs = {"train": train, "test": test, "files_table": files_table}
        self._output = output
        self._strict = strict
        self._sort = sort
        self._progress = Location(spark, f"{output}/_progress.json")
        self._checked_model: CountModel | None = None
        self._corpora: dict[str, Corpus] = {}

    def run(self, resume: bool = False, stop_after: str | None = None) -> None:
        """Run the stages in order, skipping finished ones if ``resume`` is set. Stops at the first failure."""
        self._begin()
        finished = self.finished() if resume else []
        for stage in STAGES:
            if stage in finished:
                log.info("stage %s is already finished", stage)
            else:
                finished = self._run_stage(stage, finished)
            if stage == "term_counts":
                self.model()
            if stage == stop_after:
                return

    def run_stage(self, stage: str) -> None:
        """Run one stage from the stored output of its dependencies, and invalidate its downstream stages."""
        self._begin()
        self._run_stage(stage, self.finished())

    def finished(self) -> list[str]:
        """Return the stages that have completed for this run's inputs."""
        try:
            progress = (
                json.loads(self._progress.read_text())
                if self._progress.exists()
                else {}
            )
        except json.JSONDecodeError:
            return []
        return progress["finished"] if progress.get("inputs") == self._inputs else []

    def result(self, stage: str) -> DataFrame:
        """Read the output table of a finished stage."""
        if stage not in self.finished():
            raise StorageError(f"stage {stage} has not finished in {self._output}")
        return read_parquet(self._spark, self._table_path(stage), STAGES[stage].schema)

    def model(self) -> CountModel:
        """Return the model built from the two counting stages. Raises if it fails validation."""
        if self._checked_model is None:
            counts = count_table(self.result("doc_counts"), self.result("term_counts"))
            self._checked_model = CountModel(counts).validate(self._strict)
        return self._checked_model

    def report(self) -> DataFrame:
        """Evaluate the stored predictions and return ``scope, label, metric, value``."""
        return evaluation_report(self.result("predictions"))

    def _begin(self) -> None:
        train, test, files_table = self._inputs.values()
        require_no_path_overlap(
            self._spark,
            self._output,
            [train, test] if files_table is None else [files_table],
        )
        if Location(self._spark, self._output).names() and not self._progress.exists():
            raise StorageError(
                f"{self._output} is not the output of an earlier run and will not be written"
            )
        self._corpora.clear()

    def _run_stage(self, stage: str, finished: list[str]) -> list[str]:
        log.info("running stage %s", stage)
        df = self._compute(stage)
        unaffected = [
            other for other in finished if stage not in (other, *STAGES[other].needs)
        ]
        self._record(unaffected)
        if stage in _COUNTING_STAGES:
            self._checked_model = None
        table_path = self._table_path(stage)
        text_path = f"{self._output}/{stage}"
        layout = STAGES[stage].layout
        for folder, kind in ((table_path, stage), (text_path, layout.kind)):
            # An interrupted stage leaves output without a marker. This run owns it, so mark it to allow the overwrite.
            if Location(self._spark, folder).exists():
                write_output_marker(self._spark, folder, kind)
        write_lines(write_parquet(df, table_path, stage), layout, text_path, self._sort)
        self._record([*unaffected, stage])
        return [*unaffected, stage]

    def _compute(self, stage: str) -> DataFrame:
        match stage:
            case "doc_counts":
                return class_doc_counts(self._corpus("train").names())
            case "term_counts":
                return count_line_terms(self._corpus("train"))
            case "documents":
                return prepare_documents(self._corpus("test").texts())
            case "predictions":
                documents = self.result("documents").withColumnRenamed("terms", "text")
                return scorer_for(self.model()).predict(
                    tokenize(documents, "path", "label", "doc_name")
                )
        raise ValueError(f"no stage is named {stage!r}")

    def _corpus(self, split: str) -> Corpus:
        """Return the corpus for ``split``, listing its files once per run. Reject an empty training set before writing."""
        if split not in self._corpora:
            corpus = Corpus.open(
                self._spark, self._inputs[split], self._inputs["files_table"]
            )
            if split == "train" and corpus.paths.isEmpty():
                raise InvalidInputError("the training set is empty")
            self._corpora[split] = corpus
        return self._corpora[split]

    def _table_path(self, stage: str) -> str:
        return f"{self._output}/tables/{stage}"

    def _record(self, finished: list[str]) -> None:
        self._progress.write_text(
            json.dumps({"inputs": self._inputs, "finished": finished})
        )
