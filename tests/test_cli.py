import pytest

from termtally.cli import main
from termtally.plans.table_jobs import load_model
from termtally.queries import models_sql, streams_sql, updates_sql
from termtally.sources.models import ModelStore
from tests import worked_example as example
from tests.awkward_tables import write_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    snapshot,
    create_texts_df,
    write_files,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def cli(tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory and asserts success."""
    write_files(tmp_path / "tree/train", example.as_files(example.TRAIN))
    write_files(tmp_path / "tree/test", example.as_files(example.TEST))

    def run_command(command):
        assert main([arg.replace("@", f"{tmp_path}/") for arg in command.split()]) == 0

    return run_command


def parse_printed_report(capsys):
    rows = [line.split("\t")[-4:] for line in capsys.readouterr().out.splitlines()]
    return [
        (scope, label or None, metric, float(value))
        for scope, label, metric, value in rows
    ]


def test_running_jobs_individually_produces_expected_report(cli, capsys):
    cli("count-documents @tree/train @doc_counts")
    cli("count-terms @tree/train @term_counts")
    cli("prepare @tree/test @documents")
    cli("predict @doc_counts @term_counts @documents @predictions --strict")
    cli("evaluate @predictions --strict")
    report = parse_printed_report(capsys)
    assert [row[:3] for row in report] == [row[:3] for row in example.REPORT]
    assert_rows(report, example.REPORT)


def test_pipeline_stops_and_resumes_on_ingested_files(spark, tmp_path, cli, capsys):
    cli("ingest @tree @files")
    cli("validate train test @findings --files-table @files")
    assert_rows(spark.read.parquet(str(tmp_path / "findings")), [])
    cli("run train test @out --files-table @files --stop-after term_counts")
    cli("run train test @out --files-table @files --only documents")
    assert parse_printed_report(capsys) == []
    cli("run train test @out --files-table @files --resume")
    assert_rows(parse_printed_report(capsys), example.REPORT)


def test_model_export_import_round_trip(spark, tmp_path, cli, sample_dir):
    cli(f"train {sample_dir}/train_docs.parquet @model")
    cli(f"merge {sample_dir}/test_docs.parquet @model more")
    cli("export-model @model @text --single-file")
    cli("audit-model @text/doc_counts @text/term_counts @findings")
    cli("import-model @text/doc_counts @text/term_counts @copy first --strict")
    cli(f"classify @copy {sample_dir}/incoming_docs.parquet @predictions")
    assert read_output_lines(tmp_path / "text/doc_counts")
    assert_rows(spark.read.parquet(str(tmp_path / "findings")), [])
    assert_rows(
        *(load_model(spark, str(tmp_path / name)).counts for name in ("copy", "model"))
    )
    docs = spark.read.parquet(f"{sample_dir}/incoming_docs.parquet")
    assert_rows(
        spark.read.parquet(str(tmp_path / "predictions")).select("doc_id"),
        docs.select("doc_id").distinct(),
    )


def test_replaying_batch_changes_as_stream_is_idempotent(
    spark, tmp_path, cli, awkward_dir
):
    cli(f"init-training-set {awkward_dir}/train_docs.parquet @set")
    cli(f"apply-changes {awkward_dir}/train_changes.parquet @set january")
    cli(f"stream-changes {awkward_dir}/train_changes.parquet @set")
    store = ModelStore(spark, str(tmp_path / "set/model"))
    assert_matches_sql(store.read(), updates_sql.APPLY_TRAINING_CHANGES, awkward_dir)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory, awkward_dir):
    """Return a directory containing a ``model`` fitted on the training table and its daily ``history``."""
    base_dir = tmp_path_factory.mktemp("trained")
    train_path = f"{awkward_dir}/train_docs.parquet"
    assert main(["train", train_path, f"{base_dir}/model"]) == 0
    changes_path = f"{awkward_dir}/train_changes.parquet"
    assert (
        main(
            [
                "refresh-history",
                f"{base_dir}/model",
                train_path,
                changes_path,
                f"{base_dir}/history",
            ]
        )
        == 0
    )
    return base_dir


STREAM_COMMANDS = {
    "stream-classify model incoming_docs": streams_sql.STREAM_CLASSIFY,
    "stream-daily history incoming_docs": streams_sql.STREAM_CLASSIFY_DAILY_MODEL,
    "stream-volume model incoming_docs": streams_sql.STREAM_CLASS_VOLUME,
    "stream-accuracy model incoming_docs label_reviews": streams_sql.STREAM_REVIEW_ACCURACY,
    "stream-lines model shipped_lines": streams_sql.STREAM_ASSEMBLE_AND_CLASSIFY,
    "stream-train corpus_files": streams_sql.STREAM_TRAIN_COUNTS,
    "stream-metrics prediction_lines": streams_sql.STREAM_CLASS_METRICS,
}


@pytest.mark.parametrize("command", STREAM_COMMANDS)
def test_streaming_command_writes_snapshot(
    spark, tmp_path, cli, awkward_dir, trained, command
):
    name, *inputs = command.split()
    paths = [
        (
            str(trained / arg)
            if (trained / arg).exists()
            else f"{awkward_dir}/{arg}.parquet"
        )
        for arg in inputs
    ]
    cli(f"{name} {' '.join(paths)} @job --snapshot @snapshot")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "snapshot")),
        STREAM_COMMANDS[command],
        awkward_dir,
    )


def test_query_command_runs_builtin_query(spark, tmp_path, cli, awkward_dir):
    cli(f"query class_priors {awkward_dir} @priors")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "priors")),
        models_sql.CLASS_PRIORS,
        awkward_dir,
    )


@pytest.mark.parametrize(
    "command",
    [
        "run @nowhere @nowhere @out",
        "query no_such_query @tables @out",
        "predict @in_use @b @c @in_use",
    ],
)
def test_failed_command_returns_nonzero_exit_code(tmp_path, caplog, command):
    assert main(command.replace("@", f"{tmp_path}/").split()) == 1
    assert command.split()[1].lstrip("@") in caplog.text


@pytest.fixture(scope="module")
def classified(spark, tmp_path_factory):
    """Return a directory containing the worked example's tables (with custom column names), model and predictions."""
    base_dir = tmp_path_factory.mktemp("classified")
    column_args = ["--label-column", "topic", "--text-column", "body"]
    for name, texts in (("train", example.TRAIN), ("test", example.TEST)):
        df = create_texts_df(spark, [*example.as_rows(texts), (9, None, "Tokyo")])
        df.toDF("doc_id", "topic", "body").write.parquet(f"{base_dir}/{name}")
    assert main(["train", f"{base_dir}/train", f"{base_dir}/model", *column_args]) == 0
    assert (
        main(
            [
                "classify",
                f"{base_dir}/model",
                f"{base_dir}/test",
                f"{base_dir}/predictions",
                *column_args,
            ]
        )
        == 0
    )
    write_table(base_dir / "paths/part-0", "path", [("train/a/1",)])
    write_files(base_dir / "prose", {"a/letter": "Dear reader\n"})
    return base_dir


def test_train_classify_and_evaluate_on_tables(
    spark, tmp_path, cli, classified, capsys, caplog
):
    for option in ("", "--report @report", "--report @report"):
        cli(f"evaluate {classified}/predictions --label-column topic {option}")
        assert_rows(parse_printed_report(capsys), example.REPORT)
    assert "skipped 1 rows" in caplog.text
    micro_metrics = spark.read.parquet(str(tmp_path / "report")).filter(
        "scope = 'micro'"
    )
    assert_rows(micro_metrics, [("micro", None, 4, 1, 1, 0.8, 0.8, 0.8)])


def test_stream_classify_supports_custom_column_names(spark, tmp_path, cli, classified):
    cli(
        f"stream-classify {classified}/model {classified}/test @job --text-column body --snapshot @snapshot"
    )
    expected = spark.read.parquet(f"{classified}/predictions").drop("topic")
    assert_rows(spark.read.parquet(str(tmp_path / "snapshot")), expected)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("classify @model @test @test --text-column body", "is an input"),
        (
            "classify @model @predictions @predictions --text-column predicted",
            "is an input",
        ),
        ("classify @model @test @train --text-column body", "no earlier output"),
        ("count-terms @prose @prose/counts", "is an input"),
        ("count-terms @prose @predictions", "no earlier output"),
        ("count-terms train @counts --files-table @paths", "'content' is missing"),
        ("stream-classify @model @test @job", "'text' is missing"),
        ("evaluate @predictions", "'label' is missing"),
        (
            "evaluate @predictions --label-column topic --report @train",
            "no earlier output",
        ),
        ("evaluate @prose", "no line that is a prediction"),
        ("evaluate @prose --report @report", "not a Parquet table"),
    ],
)
def test_unsafe_or_invalid_command_fails_without_modifying_files(
    classified, caplog, command, message
):
    before = snapshot(classified)
    assert main(command.replace("@", f"{classified}/").split()) == 1
    assert message in caplog.text
    assert snapshot(classified) == before


@pytest.mark.parametrize(
    ("stored_term", "winner"), [("x", "stored"), ("y", "retrained")]
)
def test_retrained_model_is_promoted_only_if_better(
    spark, tmp_path, cli, capsys, stored_term, winner
):
    write_files(
        tmp_path,
        {
            "docs/p": "a\t1\nb\t1\n",
            "terms/p": f"a\t{stored_term}\t2\nb\tz\t1\n",
            "inbox/note": "x",
        },
    )
    write_table(tmp_path / "table", "doc_id label text", [(1, "a", "x"), (2, "b", "y")])
    cli("promote @docs @terms @table @table @model")
    output_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [row for row in output_rows if row[-1] == "True"] == [
        [winner, "2", "2", "1.0", "True"]
    ]
    candidates = {
        name: load_model(spark, f"{tmp_path}/model/candidates/{name}")
        for name in ("stored", "retrained")
    }
    assert_rows(
        load_model(spark, f"{tmp_path}/model").counts, candidates[winner].counts
    )
    cli("classify-files @model @inbox @predictions")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/predictions").drop("log_score"),
        [("note", 1, "a")],
    )
