"""Check the physical plan properties that jobs need to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termtally import joins, scorer_for, tokenize
from termtally.errors import StorageError
from termtally.operators.scoring import lookup_likelihoods, score_documents
from termtally.operators.weights import (
    BROADCAST_BYTES_SETTING,
    DENSE_CLASSES_SETTING,
    ROW_OVERHEAD_BYTES,
)
from termtally.queries import classification_sql, models_sql
from termtally.queries.catalog import all_queries
from termtally.queries.dataset import Dataset
from termtally.sources.scratch import new_scratch_path
from tests.support import assert_matches_sql, assert_rows, measured, rows_of, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "score_documents",
        "lookup_likelihoods",
        "class_priors",
        "class_similarity",
        "compare_runs",
        "tune_smoothing",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, awkward_dir, plan_of, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        plan_of(all_queries()[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "name", ["telling_terms", "select_terms_chi_square", "review_queue"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(all_queries()[name](spark, awkward_dir))
    )


def test_counting_documents_prunes_text_column(spark, awkward_dir, plan_of):
    assert set(
        re.findall(
            r"ReadSchema: (\S+)",
            plan_of(all_queries()["class_priors"](spark, awkward_dir)),
        )
    ) == {"struct<label:string>"}


def test_scoring_with_small_model_shuffles_one_row_per_document(
    spark, sample_dir, plan_of
):
    dataset = Dataset(spark, sample_dir)
    plan = plan_of(
        scorer_for(dataset.model()).predict(
            tokenize(dataset.table("test_docs"), "doc_id")
        )
    )
    docs_subplan = plan.split("BroadcastExchange")[0]
    assert re.findall(r"Exchange \w+\((\w+)", docs_subplan) == ["doc_id"]
    assert re.search(
        "Exchange.*partial_sum.*BroadcastHashJoin", docs_subplan, re.DOTALL
    )


@pytest.mark.parametrize(
    ("name", "setting"), [("tune_smoothing", "alpha"), ("prune_model", "cutoff")]
)
def test_parameter_sweep_uses_single_term_join(
    spark, awkward_dir, plan_of, name, setting
):
    post_join_plan, _ = re.split(
        r"Join \[term#", plan_of(all_queries()[name](spark, awkward_dir))
    )
    assert re.search(rf"Generate .*{setting}#\d+\]$", post_join_plan, re.MULTILINE)


def test_large_vocabulary_broadcasts_only_most_frequent_terms(
    spark, sample_dir, configure
):
    configure(BROADCAST_BYTES_SETTING, 100_000)
    dataset = Dataset(spark, sample_dir)
    model = dataset.model()
    scorer = scorer_for(model)
    counts_df = model.term_counts.groupBy("term").agg(F.sum("n").alias("n"))
    row_bytes = F.octet_length("term") + 8 * F.size("weights") + ROW_OVERHEAD_BYTES
    head_bytes, min_head_count = (
        scorer.table.head.join(counts_df, "term")
        .agg(F.sum(row_bytes), F.min("n"))
        .first()
    )
    assert 50_000 < head_bytes <= 100_000
    assert (
        scorer.table.tail.join(counts_df, "term").agg(F.max("n")).first()[0]
        < min_head_count
    )
    assert_matches_sql(
        scorer.predict(dataset.docs("test_docs", "label")),
        classification_sql.PREDICT,
        sample_dir,
    )


def predict(docs, model):
    return scorer_for(model).predict(docs)


def predict_where_they_lie(docs, model):
    return predict(docs.repartition(2, "doc_id"), model)


@pytest.mark.parametrize(
    "operator", [score_documents, predict, predict_where_they_lie, lookup_likelihoods]
)
def test_documents_are_scanned_once_over_broadcast_budget(
    spark, awkward_dir, configure, plan_of, operator
):
    dataset = Dataset(spark, awkward_dir)
    model = dataset.model()
    docs = dataset.docs("test_docs")
    expected = operator(docs, model).collect()
    configure(BROADCAST_BYTES_SETTING, 1500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = operator(docs, model)
    assert_rows(result_df.collect(), expected)
    final_plan = plan_of(result_df).split("== Initial Plan ==")[0]
    nodes = re.findall(r"[+:]- (?:\*\(\d+\) )?(\w+)", final_plan)
    assert [
        nodes.count(name) for name in ("FileScan", "BroadcastExchange", "SortMergeJoin")
    ] == [1, 1, 1]
    assert len(re.findall(r"Generate posexplode\((?:tokens|run_ends)", final_plan)) == 1


def test_frequent_terms_are_aggregated_before_shuffle(spark, awkward_dir, configure):
    configure(BROADCAST_BYTES_SETTING, 1500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    scorer = scorer_for(Dataset(spark, awkward_dir).model())
    frequent_term = scorer.table.head.first().term
    rare_term = scorer.table.tail.first().term
    tokens = F.flatten(
        F.array_repeat(F.lit([frequent_term] * 8 + [rare_term, "never seen"]), 100)
    )
    docs = spark.range(100, numPartitions=3).select(
        (F.col("id") * 2).alias("doc_id"), tokens.alias("tokens")
    )
    with measured(spark) as metrics:
        assert len(scorer.predict(docs).collect()) == 100
    # Each document's partial sums are shuffled once and its two non-broadcast terms three times each.
    # The vocabulary tail is shuffled once.
    assert metrics.rows_shuffled <= 100 * (1 + 2 * 3) + scorer.table.tail.count()


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 20_000},
        {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"},
        {"spark.sql.adaptive.enabled": False},
        {"spark.sql.unionOutputPartitioning": False},
        {DENSE_CLASSES_SETTING: 2},
    ],
    ids=[
        "merged partitions",
        "broadcast tail",
        "not adaptive",
        "plain union",
        "sparse sums",
    ],
)
def test_non_broadcast_terms_are_aggregated_per_document_under_any_plan(
    spark, sample_dir, configure, settings
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 11,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in {
        BROADCAST_BYTES_SETTING: 100_000,
        **shuffle_conf,
        **settings,
    }.items():
        configure(key, value)
    assert_matches_sql(
        all_queries()["predict"](spark, sample_dir),
        classification_sql.PREDICT,
        sample_dir,
    )


@pytest.mark.parametrize(
    "key_bytes",
    [None, 0, 1 << 20],
    ids=["whole", "many batch terms", "few batch terms"],
)
def test_non_broadcast_hot_key_triggers_skew_join(
    spark, awkward_dir, configure, plan_of, monkeypatch, key_bytes
):
    configure(BROADCAST_BYTES_SETTING, 1500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1000)
    scorer = scorer_for(Dataset(spark, awkward_dir).model())
    rare_terms = [row.term for row in scorer.table.tail.collect()]
    tokens = F.when(F.col("doc_id") < 10, F.lit(rare_terms)).otherwise(
        F.lit(["x", "viral"])
    )
    docs = (
        spark.range(30_000, numPartitions=6).toDF("doc_id").withColumn("tokens", tokens)
    )
    if key_bytes is not None:
        monkeypatch.setattr(joins, "_MAX_BROADCAST_KEY_BYTES", key_bytes)
        scorer = scorer.narrowed_to(docs)
    prediction_counts_df = (
        scorer.predict(docs).groupBy("predicted", "log_score").count()
    )
    assert sorted(row["count"] for row in prediction_counts_df.collect()) == [
        10,
        29_990,
    ]
    assert "skew=true" in plan_of(prediction_counts_df)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("predict", classification_sql.PREDICT),
        ("export_sorted_model", models_sql.EXPORT_SORTED_MODEL),
    ],
    ids=["scores", "line numbers"],
)
def test_results_are_recomputed_correctly_after_shuffle_output_loss(
    spark, awkward_dir, name, sql
):
    result_df = all_queries()[name](spark, awkward_dir)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(result_df.collect(), rows_of(run_sql(sql, awkward_dir)))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "job")
