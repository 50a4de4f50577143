"""Check that every query expressible in SQL returns exactly the same results as its reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from termtally.operators.weights import BROADCAST_BYTES_SETTING, DENSE_CLASSES_SETTING
from termtally.queries.catalog import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name in QUERIES if SQL[name]]

# One query per strategy for building, joining or aggregating weights.
QUERIES_USING_WEIGHTS = [
    "predict",
    "lookup_likelihoods",
    "complement_classify",
    "cross_validate",
    "leave_one_out_predictions",
    "prune_model",
    "class_similarity",
    "semi_supervised_em",
    "stream_classify",
]


def compare(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    """Return futures for the selected comparisons. They run concurrently because each leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, tables): pool.submit(compare, spark, name, data_dirs[tables])
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_USING_WEIGHTS)
def test_query_matches_sql_over_broadcast_budget_with_many_classes(
    spark, awkward_dir, configure, name
):
    configure(BROADCAST_BYTES_SETTING, 1500)
    configure(DENSE_CLASSES_SETTING, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    compare(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "tfidf_classify",
        "tune_smoothing",
        "explain_predictions",
        "stream_classify_daily_model",
    ],
)
def test_query_matches_sql_over_broadcast_budget_with_few_classes(
    spark, awkward_dir, configure, name
):
    configure(BROADCAST_BYTES_SETTING, 1500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    compare(spark, name, awkward_dir)


def test_only_estimation_and_file_ingestion_queries_lack_reference_sql():
    assert QUERIES.keys() - QUERIES_WITH_SQL == {
        "approx_frequent_terms",
        "approx_score_quantiles",
        "approx_vocabulary_sizes",
        "bootstrap_metric_intervals",
        "classify_folder_tree",
        "discover_classes",
        "fit_temperature",
        "fixed_size_model_classify",
        "logistic_baseline",
    }
