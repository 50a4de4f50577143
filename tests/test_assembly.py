"""Tests for assembling documents from shipped lines: line counting and shuffle volume."""

import pytest
from pyspark.sql import functions as F

from termtally.operators.documents import assemble_documents
from tests.support import assert_rows, measured, create_df

LINES_SCHEMA = "path string, byte_offset bigint, line string"
LARGE_OFFSET = 1 << 40


def test_small_file_lines_are_shuffled_once(spark):
    n_files, n_lines = 50, 5000
    lines = spark.range(n_lines, numPartitions=3).selectExpr(
        f"concat('a/', id % {n_files}) AS path",
        f"id DIV {n_files} * 8 AS byte_offset",
        "string(id) AS line",
    )
    with measured(spark) as metrics:
        assert [row.n_terms for row in assemble_documents(lines).collect()] == [
            n_lines // n_files
        ] * n_files
    assert metrics.rows_shuffled == n_lines


def test_large_file_aggregation_is_distributed_across_tasks(spark, configure):
    configure("spark.sql.shuffle.partitions", 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    n_lines = 100_000
    lines = spark.range(n_lines, numPartitions=3).select(
        F.lit("a/long").alias("path"),
        (F.col("id") * 4).alias("byte_offset"),
        F.lit("y x").alias("line"),
    )
    context = spark.sparkContext._jsc.sc()
    first_stage = context.dagScheduler().nextStageId()
    expected_terms = " ".join(["x"] * n_lines + ["y"] * n_lines)
    assert_rows(
        assemble_documents(lines),
        [("a/long", "a", "long", n_lines, 2 * n_lines, expected_terms)],
    )
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage, context.dagScheduler().nextStageId())
    task_lists = (
        context.statusStore().taskList(stage_id, 0, 100) for stage_id in stage_ids
    )
    task_metrics = (
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    assert (
        0
        < max(task.shuffleReadMetrics().recordsRead() for task in task_metrics)
        < n_lines / 5
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"spark.sql.adaptive.enabled": False},
        {"spark.sql.unionOutputPartitioning": False},
    ],
    ids=["default", "not adaptive", "plain union"],
)
def test_edge_case_lines_are_counted_consistently_at_any_offset(
    spark, configure, settings
):
    for key, value in settings.items():
        configure(key, value)
    offsets = [
        None,
        -1,
        0,
        *range((1 << 14) - 10, (1 << 14) + 2),
        LARGE_OFFSET,
        (1 << 63) - 1,
    ]
    lines = [("t/a/f", offset, "y x\x01\tx y") for offset in offsets]
    lines += [
        ("blank", offset, line)
        for offset in (0, LARGE_OFFSET)
        for line in (None, "", " \t")
    ]
    lines += [
        ("a/clash", 0, "y"),
        ("a/clash", 0, "x"),
        ("a/end", LARGE_OFFSET, "z"),
        (None, 0, "é"),
        (None, LARGE_OFFSET, "z"),
    ]
    n = len(offsets)
    assert_rows(
        assemble_documents(create_df(spark, LINES_SCHEMA, lines * 2)),
        [
            (
                "t/a/f",
                "a",
                "f",
                n,
                4 * n,
                " ".join(["x"] * n + ["x\x01"] * n + ["y"] * 2 * n),
            ),
            ("blank", None, "blank", 6, 0, ""),
            ("a/clash", "a", "clash", 2, 2, "x y"),
            ("a/end", "a", "end", 1, 1, "z"),
            (None, None, None, 2, 2, "z é"),
        ],
    )


def test_empty_input_returns_no_documents(spark):
    assert_rows(assemble_documents(create_df(spark, LINES_SCHEMA, [])), [])
