import pytest

from termtally.errors import InvalidInputError, StorageError
from termtally.plans import staged_run
from termtally.plans.staged_run import STAGES, StagedRun
from termtally.sources import corpus
from tests import worked_example as example
from tests.support import assert_rows, snapshot, write_files, read_output_lines


@pytest.fixture
def folders(tmp_path):
    train_dir = write_files(tmp_path / "train", example.as_files(example.TRAIN))
    return (
        train_dir,
        write_files(tmp_path / "test", example.as_files(example.TEST)),
        str(tmp_path / "out"),
    )


def test_run_writes_all_stage_outputs_and_rerun_overwrites_them(
    spark, tmp_path, folders
):
    run = StagedRun(spark, *folders, sort=True)
    run.run()
    assert_rows(run.report(), example.REPORT)
    assert read_output_lines(tmp_path / "out/doc_counts") == example.DOC_COUNT_LINES
    assert read_output_lines(tmp_path / "out/term_counts") == example.TERM_COUNT_LINES
    assert "china\tt2\tBeijing Chinese" in read_output_lines(tmp_path / "out/documents")
    prediction_rows = [
        line.split("\t") for line in read_output_lines(tmp_path / "out/predictions")
    ]
    assert_rows(
        [(*fields[:3], float(fields[3])) for fields in prediction_rows],
        example.PREDICTIONS,
    )

    write_files(tmp_path / "train", {"japan/d5": ""})
    run.run(stop_after="doc_counts")
    assert read_output_lines(tmp_path / "out/doc_counts") == ["china\t3", "japan\t2"]
    assert run.finished() == ["doc_counts"]


def test_resume_skips_finished_stages_and_reruns_failed_stage(
    spark, tmp_path, folders, monkeypatch
):
    def fail_after_partial_write(*_):
        write_files(tmp_path / "out/documents", {"part-0": "half a li"})
        raise OSError("stopped")

    StagedRun(spark, *folders).run(stop_after="term_counts")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(staged_run, "write_lines", fail_after_partial_write)
        StagedRun(spark, *folders).run(resume=True)

    resumed_run = StagedRun(spark, *folders)
    assert resumed_run.finished() == ["doc_counts", "term_counts"]
    with pytest.raises(StorageError, match="documents has not finished"):
        resumed_run.run_stage("predictions")

    # Retraining would pick up this file and change the predictions.
    write_files(tmp_path / "train", {"china/late": "Osaka\nKyoto\n"})
    resumed_run.run(resume=True)
    assert resumed_run.finished() == list(STAGES)
    assert_rows(resumed_run.result("predictions").drop("path"), example.PREDICTIONS)
    assert len(read_output_lines(tmp_path / "out/documents")) == len(example.TEST)

    resumed_run.run_stage("doc_counts")
    assert "predictions" not in resumed_run.finished()


def test_changing_input_paths_invalidates_finished_stages(spark, tmp_path, folders):
    train_dir, test_dir, output_dir = folders
    StagedRun(spark, train_dir, test_dir, output_dir).run(stop_after="doc_counts")
    assert StagedRun(spark, test_dir, train_dir, output_dir).finished() == []


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({".hidden": "x"}, "training set is empty"),
        ({"a/1": "x", "mute/1": "\n"}, "'mute'"),
    ],
)
def test_invalid_training_set_aborts_run(spark, tmp_path, folders, files, message):
    run = StagedRun(
        spark, write_files(tmp_path / "bad", files), *folders[1:], strict=True
    )
    with pytest.raises(InvalidInputError, match=message):
        run.run()
    assert not (tmp_path / "out/documents").exists()


def test_empty_training_dir_preserves_previous_output(spark, tmp_path, folders):
    StagedRun(spark, *folders).run(stop_after="term_counts")
    before = snapshot(folders[2])
    with pytest.raises(InvalidInputError, match="training set is empty"):
        StagedRun(spark, write_files(tmp_path / "empty", {}), *folders[1:]).run()
    assert snapshot(folders[2]) == before


def test_run_rejects_output_dir_with_unrelated_files(spark, tmp_path, folders):
    write_files(tmp_path / "out", {"documents/part-0": "precious"})
    with pytest.raises(StorageError, match="not the output of an earlier run"):
        StagedRun(spark, *folders).run()
    assert list(snapshot(folders[2]).values()) == [b"precious"]


def test_run_lists_training_dir_once(spark, folders, monkeypatch):
    listed_paths = []
    original_cls = corpus.MountedTree
    monkeypatch.setattr(
        corpus,
        "MountedTree",
        lambda *args: listed_paths.append(args[1]) or original_cls(*args),
    )
    StagedRun(spark, *folders).run(stop_after="term_counts")
    assert listed_paths == [folders[0]]
