import pytest

from termtally import CountModel
from termtally.cli import main
from termtally.errors import InvalidInputError, StorageError
from termtally.operators.regrouping import parse_mapping, regroup_classes
from termtally.plans.maintenance import regroup_model, regroup_text_model
from termtally.plans.table_jobs import classify_job, load_model, train_job
from termtally.sources.quarantine import rejected_path
from tests.support import assert_rows, snapshot, create_texts_df, write_files

TEXTS = [
    (1, "a", "x y"),
    (2, "A", "x"),
    (3, "b", "y y z"),
    (4, "c", "w"),
    (5, "d", "x v"),
]


@pytest.mark.parametrize(
    "mapping",
    [
        {},
        {"A": "a", "b": "a", "c": None, "absent": "d"},
        {"a": "b", "b": "a"},
        {"a": "b", "b": "c", "c": None},
    ],
    ids=["nothing", "merge and retire", "swap", "chain"],
)
def test_regrouping_matches_training_on_relabelled_documents(spark, mapping):
    relabelled_rows = [
        (doc_id, mapping.get(label, label), text) for doc_id, label, text in TEXTS
    ]
    regrouped_df = regroup_classes(
        CountModel.fit(create_texts_df(spark, TEXTS)).counts, mapping
    )
    assert_rows(
        regrouped_df, CountModel.fit(create_texts_df(spark, relabelled_rows)).counts
    )


def test_parse_mapping_preserves_spaces_and_allows_duplicates():
    assert parse_mapping("a b\t c\r\n\nold\na b\t c") == {"a b": " c", "old": None}


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("a\tb\na\tc", "two outcomes"),
        ("a\tb\na", "'b' and retired"),
        ("a\t", "lacks"),
        ("a\tb\tc", "one tab"),
    ],
)
def test_parse_mapping_rejects_invalid_input(text, message):
    with pytest.raises(InvalidInputError, match=message):
        parse_mapping(text)


def test_regroup_text_model_preserves_source_and_writes_usable_model(spark, tmp_path):
    # The line "cut" is intentionally malformed.
    src = write_files(
        tmp_path / "old",
        {"docs/0": "a\t2\nb\t1\nc\t9\ncut\n", "terms/0": "a\tx\t3\nb\tx\t4\nc\tx\t9\n"},
    )
    count_paths = (f"{src}/docs", f"{src}/terms")
    dst = str(tmp_path / "new")
    before = snapshot(src)
    with pytest.raises(InvalidInputError, match="two outcomes"):
        regroup_text_model(spark, *count_paths, [("a", "b"), ("a", None)], dst)
    with pytest.raises(StorageError, match="overlaps"):
        regroup_text_model(spark, *count_paths, {}, src)
    assert snapshot(tmp_path) == before

    model = regroup_text_model(
        spark, *count_paths, {"a": "ab", "b": "ab", "c": None}, dst
    )
    assert_rows(model.counts, [("ab", None, 3), ("ab", "x", 7)])
    assert_rows(
        spark.read.parquet(rejected_path(dst, "invalid_model_lines")).select("line"),
        [("cut",)],
    )
    assert_rows(
        classify_job(
            dst, create_texts_df(spark, [(1, None, "x")]), str(tmp_path / "out")
        ),
        [(1, None, "ab", 0.0)],
    )
    assert snapshot(src) == before


def test_regroup_command_writes_model_and_empty_result_is_rejected(spark, tmp_path):
    src = str(tmp_path / "old")
    dst = str(tmp_path / "new")
    train_job(create_texts_df(spark, TEXTS[:2]), src)
    assert (
        main(
            [
                "regroup",
                src,
                f"{write_files(tmp_path, {'mapping': 'A\ta\n'})}/mapping",
                dst,
            ]
        )
        == 0
    )
    with pytest.raises(InvalidInputError, match="empty"):
        regroup_model(spark, src, {"a": None, "A": None}, dst)
    assert_rows(
        load_model(spark, dst).counts, [("a", None, 2), ("a", "x", 2), ("a", "y", 1)]
    )
