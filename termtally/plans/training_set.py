"""Keep a persisted corpus and the model trained on its labelled documents in sync as changes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import StorageError
from termtally.joins import KeyMatcher
from termtally.operators.changes import compute_count_deltas, latest_changes
from termtally.sources.batches import BatchTable, Snapshots, upsert
from termtally.sources.models import ModelStore
from termtally.sources.scratch import materialize

_VERSIONS_SCHEMA = "doc_id bigint, label string, text string, deleted boolean, changed_at timestamp, change_id bigint"


def _filter_newer_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep changes newer than the document's last change in ``versions``, if any. Expects one change per document."""
    sequence_key = F.struct("changed_at", "change_id")
    current_keys = versions.filter(F.col("changed_at").isNotNull()).select(
        "doc_id", sequence_key.alias("current")
    )
    joined = changes.join(current_keys, "doc_id", "left")
    return joined.filter(
        F.col("current").isNull() | (sequence_key > F.col("current"))
    ).drop("current")


class TrainingSet:
    """Manages the corpus ``snapshots``, the ``edits`` streamed since the latest snapshot, and the ``model``.

    The corpus stores each document's latest change, including tombstones, so stale or duplicate changes are ignored
    regardless of arrival order. The model is updated batch by batch, and catches up if a job stops between the corpus
    write and the model write.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.snapshots = Snapshots(
            spark, f"{base_dir}/corpus", f"{_VERSIONS_SCHEMA}, written_by string"
        )
        self.edits = BatchTable(spark, f"{base_dir}/edits", _VERSIONS_SCHEMA)
        self.model = ModelStore(spark, f"{base_dir}/model")

    def initialize(self, texts: DataFrame) -> None:
        """Initialize the training set from a ``(doc_id, label, text)`` table, unless it already exists."""
        if not self.snapshots.names() and not self.edits.n_batches():
            defaults = {
                "deleted": False,
                "changed_at": None,
                "change_id": None,
                "written_by": "initial",
            }
            self.snapshots.add(
                "initial",
                texts.withColumns(
                    {name: F.lit(value) for name, value in defaults.items()}
                ),
            )
        self.count_snapshots()

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Upsert changes into a new snapshot and recount only the affected documents. Idempotent per ``batch_id``."""
        if self.edits.n_batches():
            raise StorageError(
                f"a stream keeps the edits in {self.edits.path}, so further changes must go through it"
            )
        snapshot = self.snapshots.newest()
        updates = _filter_newer_changes(latest_changes(changes), snapshot).withColumn(
            "written_by", F.lit(batch_id)
        )
        self.snapshots.add(
            batch_id, upsert(snapshot, updates.select(snapshot.columns), "doc_id")
        )
        self.count_snapshots()

    def count_snapshots(self) -> None:
        """Update the model with the count deltas of every snapshot that has not been applied yet."""
        applied_batches = set(self.model.batches())
        for batch_id in (
            name for name in self.snapshots.names() if name not in applied_batches
        ):
            before, after = self.snapshots.around(batch_id)
            changes = after.filter(F.col("written_by") == batch_id)
            replaced = before.join(changes, "doc_id", "left_semi").filter(
                ~F.col("deleted")
            )
            self.model.add(batch_id, compute_count_deltas(replaced, changes))

    def apply_streamed(
        self, changes: DataFrame, superseded: DataFrame, batch_id: int
    ) -> None:
        """Apply a micro-batch, given its latest change per document and the streamed changes that these supersede."""
        snapshot = self.snapshots.newest()
        if self.snapshots.names():
            snapshot = materialize(
                KeyMatcher(changes.select("doc_id")).matching_wide(snapshot)
            )
        previous_versions = latest_changes(
            superseded.unionByName(snapshot.drop("written_by"))
        )
        updates = self.edits.add(batch_id, _filter_newer_changes(changes, snapshot))
        replaced = previous_versions.join(updates, "doc_id", "left_semi").filter(
            ~F.col("deleted")
        )
        self.model.add(f"stream-{batch_id}", compute_count_deltas(replaced, updates))

    def documents(self) -> DataFrame:
        """Return ``doc_id, label, text`` for the current version of each non-deleted document."""
        latest_edits = latest_changes(self.edits.read().drop("batch"))
        current = upsert(
            self.snapshots.newest().drop("written_by"), latest_edits, "doc_id"
        )
        return current.filter(~F.col("deleted")).select("doc_id", "label", "text")
