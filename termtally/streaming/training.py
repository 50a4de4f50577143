"""Incrementally update a saved model from a stream. The model is always complete and can be loaded at any time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.changes import latest_changes
from termtally.operators.counting import count_documents
from termtally.operators.documents import tokenize_lines
from termtally.plans.training_set import TrainingSet
from termtally.sources.corpus import Corpus
from termtally.sources.models import ModelStore
from termtally.sources.tables import conform_to_schema
from termtally.streaming.base import StatefulJob, StreamJob, spread
from termtally.streaming.revisions import FACT_FIELDS, compute_revisions


class FileTrainer(StreamJob):
    """Trains the model in ``model_dir`` on incoming ``(path, content)`` files under ``root``, one term per line."""

    def __init__(self, spark: SparkSession, model_dir: str, root: str):
        super().__init__(spark, model_dir)
        self._root = root
        self.model = ModelStore(spark, model_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        texts = Corpus.from_table(batch_df, self._root, spread).texts()
        self.model.add(
            f"stream-{batch_id}", count_documents(tokenize_lines(texts, "label"))
        )

    def result(self) -> DataFrame:
        return self.model.read()


class ChangeApplier(StatefulJob):
    """Applies inserts, label updates and deletes, possibly out of order, to the training set in ``output_dir``.

    The state store holds the latest change per document, so a batch never reads the edits of earlier batches.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        # Store text as binary so that it round-trips through the state store even if it is not valid UTF-8.
        fact_schema = f"{FACT_FIELDS}, deleted boolean, label binary, text binary"
        super().__init__(spark, output_dir, fact_schema, f"{fact_schema}, sign int")
        self.training_set = TrainingSet(spark, output_dir)
        self.training_set.count_snapshots()

    def condense(self, batch_df: DataFrame) -> DataFrame:
        fact_columns = {
            "kind": F.lit("change"),
            "time": F.unix_micros("changed_at"),
            "serial": F.col("change_id"),
        }
        return latest_changes(batch_df).withColumns(fact_columns)

    def accumulate(self, facts: DataFrame) -> DataFrame:
        return compute_revisions(facts)

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        changes = updates.withColumns(
            {"changed_at": F.timestamp_micros("time"), "change_id": F.col("serial")}
        )
        latest, superseded = (changes.filter(F.col("sign") == sign) for sign in (1, -1))
        schema = self.training_set.edits.schema
        self.training_set.apply_streamed(
            conform_to_schema(latest, schema),
            conform_to_schema(superseded, schema),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.training_set.model.read()
