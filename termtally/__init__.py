"""TermTally: Naive Bayes text classification on Spark, with models stored as plain count tables."""

from termtally.operators.documents import tokenize
from termtally.operators.evaluation import evaluation_report
from termtally.operators.model import CountModel
from termtally.operators.scoring import Scorer, scorer_for
from termtally.sources.corpus import Corpus
from termtally.sources.models import ModelStore

__all__ = [
    "Corpus",
    "CountModel",
    "ModelStore",
    "Scorer",
    "evaluation_report",
    "scorer_for",
    "tokenize",
]
