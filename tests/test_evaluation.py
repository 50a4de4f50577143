import math

import pytest

from termtally.operators import evaluation, runs
from tests.support import assert_rows, create_df

NAN = math.nan


def report_rows(*groups):
    return [
        (scope, label, *metric)
        for scope, label, *values in groups
        for metric in zip(evaluation.METRICS, values)
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        pytest.param(
            "aa aa aa ab bb bb bc cc ca ca",
            report_rows(
                ("class", "a", 3 / 5, 3 / 4, 2 / 3),
                ("class", "b", 2 / 3, 2 / 3, 2 / 3),
                ("class", "c", 1 / 2, 1 / 3, 2 / 5),
                ("macro", None, 53 / 90, 7 / 12, 26 / 45),
                ("micro", None, 3 / 5, 3 / 5, 3 / 5),
            ),
            id="macro F1 is the plain mean",
        ),
        pytest.param(
            "aa az ba",
            report_rows(
                ("class", "a", 0.5, 0.5, 0.5),
                ("class", "b", NAN, 0.0, NAN),
                ("class", "z", 0.0, NAN, NAN),
                ("macro", None, NAN, NAN, NAN),
                ("micro", None, 1 / 3, 1 / 3, 1 / 3),
            ),
            id="NaN spreads",
        ),
        pytest.param(
            "ab ba",
            report_rows(
                ("class", "a", 0.0, 0.0, NAN),
                ("class", "b", 0.0, 0.0, NAN),
                ("macro", None, 0.0, 0.0, NAN),
                ("micro", None, 0.0, 0.0, NAN),
            ),
            id="all wrong",
        ),
        pytest.param(
            "",
            report_rows(("macro", None, NAN, NAN, NAN), ("micro", None, NAN, NAN, NAN)),
            id="no rows",
        ),
    ],
)
def test_evaluation_report(spark, pairs, expected):
    predictions = create_df(
        spark, "label string, predicted string", map(tuple, pairs.split())
    )
    assert_rows(evaluation.evaluation_report(predictions), expected)


def test_rows_with_null_label_or_prediction_are_excluded(spark):
    predictions = create_df(
        spark, "label string, predicted string", [("a", "a"), (None, "b"), ("c", None)]
    )
    assert_rows(evaluation.confusion_counts(predictions), [("a", 1, 0, 0)])
    assert {
        row.value for row in evaluation.evaluation_report(predictions).collect()
    } == {1.0}


def test_conflicting_predictions_within_run_are_excluded(spark):
    lines = [
        "r a 1 a",
        "r a 1 a",
        "s a 1 b",
        "t a 1 a",
        "t a 1 b",
        "r a 2 b",
        "s a 2 b",
        "t a 2 a",
        "t b 1 a",
    ]
    schema = "run_name string, label string, doc_name string, predicted string"
    predictions = create_df(spark, schema, map(str.split, lines))
    assert_rows(
        runs.majority_vote(predictions),
        [("a", "1", "a", 1, 2), ("a", "2", "b", 2, 3), ("b", "1", "a", 1, 1)],
    )
    assert_rows(
        runs.compare_runs(predictions),
        [
            ("r", "s", 2, 1, 0, 1, 0, 1.0),
            ("r", "t", 1, 0, 0, 0, 1, 1.0),
            ("s", "t", 1, 0, 0, 0, 1, 1.0),
        ],
    )
