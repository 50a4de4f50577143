"""Tests for reports and term lists, using small tables with hand-computed results.

Each class has one training document: "x x y" for a and "y z z" for b. Both have prior 1/2 and denominator 5, so the
likelihood ratio of a to b is 3 for each x, 1/3 for each z, and 1 for any other term.
"""

import datetime
import math

import pytest

from termtally.queries.catalog import all_queries
from tests.awkward_tables import write_table
from tests.support import assert_rows, instant

JANUARY = instant("2024-01-31T23:59")
FEBRUARY = instant("2024-02-01")
LN3 = math.log(3)

TABLES = {
    "train_docs": (
        "doc_id label text",
        [(1, "a", "x x y"), (2, "b", "y z z"), (3, None, "new")],
    ),
    "test_docs": (
        "doc_id label text source written_at",
        [
            (1, "a", "x x y new", "desk", JANUARY),
            (2, "b", "z", "desk", FEBRUARY),
            (3, "b", "x z", None, FEBRUARY),
            (4, "a", "", None, None),
        ],
    ),
    "incoming_docs": (
        "doc_id text received_at",
        [
            (1, "y new new", JANUARY),
            (1, "y new new", JANUARY),
            (2, "x", JANUARY),
            (3, "z x", JANUARY),
            (4, "z z odd", JANUARY),
            (5, "z", JANUARY),
            (6, " ", FEBRUARY),
        ],
    ),
    "label_reviews": (
        "review_id doc_id label reviewed_at",
        [(1, 5, "a", JANUARY), (2, 4, None, JANUARY)],
    ),
    # The malformed lines are synthetic test data.
    "term_count_lines": (
        "file_name line",
        [("p", line) for line in ["a\tx\t1", "a\tx\t1", "a\tw\t1", "c\tx\t1", "b\tz"]],
    ),
    "prediction_lines": (
        "run_name file_name line",
        [
            ("r", "p", line)
            for line in ["a\t1\ta", "a\t1\ta", "a\t2\tb", "b\t3\tb", "b\t\ta"]
        ],
    ),
}

EXPECTED = {
    "explain_predictions": [
        (1, 1, "a", "b", "x", 2, 2 * LN3),
        (1, 2, "a", "b", "new", 1, 0.0),
        (1, 3, "a", "b", "y", 1, 0.0),
        (2, 1, "b", "a", "z", 1, LN3),
        (3, 1, "a", "b", "x", 1, LN3),
        (3, 2, "a", "b", "z", 1, -LN3),
    ],
    "review_queue": [
        ("a", 1, 1, "b", 0.0),
        ("a", 2, 3, "b", 0.0),
        ("a", 3, 2, "b", LN3),
        ("b", 1, 4, "a", 2 * LN3),
    ],
    "tune_class_thresholds": [("a", 0.0, 2, 1, 0, 4 / 5), ("b", 0.0, 2, 1, 0, 4 / 5)],
    "confidence_calibration": [
        (5, 2, 0.5, 0.5, 1.0, 0.75),
        (7, 1, 0.75, 1.0, 0.5, 1.0),
        (9, 1, 0.9, 1.0, 0.25, 1.0),
    ],
    "accuracy_by_slice": [
        ("all", "all", 4, 3, 0.75),
        ("source", "desk", 2, 2, 1.0),
        ("source", None, 2, 1, 0.5),
        ("month", "2024-01", 1, 1, 1.0),
        ("month", "2024-02", 2, 1, 0.5),
        ("month", None, 1, 1, 1.0),
        ("length", "0", 1, 1, 1.0),
        ("length", "1-9", 3, 2, 2 / 3),
    ],
    "confusion_matrix": [
        ("r", "a", "a", 2, 2 / 3, 1.0),
        ("r", "a", "b", 1, 1 / 3, 0.5),
        ("r", "b", "b", 1, 1.0, 0.5),
    ],
    "telling_terms": [
        ("a", 1, "x", 2, 0, LN3),
        ("a", 2, "y", 1, 1, 0.0),
        ("b", 1, "z", 2, 0, LN3),
        ("b", 2, "y", 1, 1, 0.0),
    ],
    "select_terms_chi_square": [("a", 1, "x", 1, 0, 2.0), ("b", 1, "z", 1, 0, 2.0)],
    "class_similarity": [("a", "b", 1, 2 / 3)],
    "model_drift": [("a", 1, 1, 1, 1 / 3), ("b", 0, 2, 0, None), ("c", 0, 0, 1, None)],
    "unknown_term_rates": [
        (datetime.date(2024, 1, 31), 5, 10, 3, 2, 0.3),
        (datetime.date(2024, 2, 1), 1, 0, 0, 0, math.nan),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name, (columns, rows) in TABLES.items():
        write_table(folder / f"{name}.parquet", columns, rows)
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, data_dir, name):
    assert_rows(all_queries()[name](spark, data_dir), EXPECTED[name])
