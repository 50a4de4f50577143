"""The standard tables of a classification project, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators.documents import filter_labelled, tokenize
from termtally.operators.model import CountModel
from termtally.sources import schemas
from termtally.sources.corpus import Corpus
from termtally.sources.filesystem import Location
from termtally.sources.stored_outputs import validate_predictions
from termtally.sources.tables import (
    read_parquet,
    read_texts,
    require_stored_columns,
    stream_parquet,
)

SCHEMAS = {
    "corpus_files": schemas.FILES,
    "shipped_lines": schemas.SHIPPED_LINES,
    "doc_count_lines": schemas.TEXT_LINES,
    "term_count_lines": schemas.TEXT_LINES,
    "prepared_lines": schemas.TEXT_LINES,
    "prediction_lines": schemas.RUN_LINES,
    "train_docs": schemas.LABELLED_TEXTS,
    "test_docs": schemas.LABELLED_TEXTS,
    "train_changes": schemas.CHANGES,
    "incoming_docs": schemas.FEED,
    "label_reviews": schemas.REVIEWS,
    "documents": schemas.PROSE,
}

UNIQUE_KEYS = {
    "corpus_files": ["path"],
    "train_docs": ["doc_id"],
    "test_docs": ["doc_id"],
    "documents": ["doc_id"],
}


class Dataset:
    """Reader for the standard tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def check(self) -> None:
        """Raise an error if any existing table is missing a column required by its schema."""
        for name, schema in SCHEMAS.items():
            if Location(self._spark, self.path(name)).exists():
                require_stored_columns(self._spark, self.path(name), schema)

    def table(self, name: str) -> DataFrame:
        return read_parquet(self._spark, self.path(name), SCHEMAS[name])

    def texts(self, name: str) -> DataFrame:
        """Read a text table for tokenization."""
        return read_texts(
            self._spark, self.path(name), SCHEMAS[name], UNIQUE_KEYS.get(name, ())
        )

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self._spark, self.path(name), SCHEMAS[name])

    def corpus(self, root: str = "") -> Corpus:
        """Open one root directory of ``corpus_files`` as a corpus, or all of them by default."""
        return Corpus.open(self._spark, root, self.path("corpus_files"))

    def model(self) -> CountModel:
        """Fit the standard model on ``train_docs``."""
        return CountModel.fit(self.texts("train_docs"))

    def docs(self, name: str, *passthrough_columns: str) -> DataFrame:
        """Read and tokenize a text table, keeping ``doc_id`` and ``passthrough_columns``."""
        return tokenize(self.texts(name), "doc_id", *passthrough_columns)

    def labelled_docs(self, name: str, *passthrough_columns: str) -> DataFrame:
        """Like :meth:`docs`, but include ``label`` and drop unlabelled rows."""
        return filter_labelled(self.docs(name, "label", *passthrough_columns))

    def stored_predictions(self) -> DataFrame:
        """Parse ``prediction_lines`` and return the valid lines as a typed DataFrame."""
        return validate_predictions(self.table("prediction_lines")).rows
