import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from termtally.errors import InvalidInputError
from termtally.llm import tokenization
from termtally.llm.packing import pack_documents, plan_placements
from termtally.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER, stored_tokens
from termtally.llm.range_coder import MAX_ID, decode_block, encode_block
from termtally.llm.token_files import (
    is_sorted_by_id,
    read_token_files,
    write_token_files,
)
from termtally.llm.tokenization import TextEncoder, tokenizer_path
from tests.awkward_tables import write_table
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.support import assert_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　.,!?#*'\"<>|0٣aZéßİΣя́漢🙂",
    *["  ", "\n\n", "'s", "'ll", "the", " word", "<|endoftext|>", "<|startoftext|>"],
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return TextEncoder(Path(tokenizer_path(name)).read_text())


def reference_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids + [2]


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def encode_texts(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()), 2)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 500)
    for text in (prose(seed, 100, 150) for seed in range(4)):
        assert encode_texts(encoder(PACKING_TOKENIZER), [text]) == [
            reference_token_ids(PACKING_TOKENIZER, text)
        ]


def test_split_sensitive_tokenizer_receives_whole_texts():
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    prefix_tokenizer.normalizer = normalizers.Prepend(">")
    assert encode_texts(TextEncoder(prefix_tokenizer.to_str()), ["a b, c"]) == [
        reference_token_ids(PACKING_TOKENIZER, ">a b, c")
    ]


def reference_packing_gaps(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large_lengths:
        gaps.append(capacity - large_lengths.pop())
        if best_fit := max(
            (length for length in large_lengths if length <= gaps[-1]), default=0
        ):
            large_lengths.remove(best_fit)
            gaps[-1] -= best_fit
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if max(gaps, default=0) < length:
            gaps.append(capacity)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    return sorted(gaps)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_placement_plan_matches_reference_bin_packing(histogram):
    sequence_lengths = Counter()
    for length, first_sequence, count, _, per_sequence in plan_placements(
        histogram, 30
    ):
        sequence_lengths.update(
            dict.fromkeys(
                range(first_sequence, first_sequence + count), length * per_sequence
            )
        )
    assert sorted(30 - n for n in sequence_lengths.values()) == reference_packing_gaps(
        list(Counter(histogram).elements()), 30
    )


def test_packed_chunks_are_contiguous_and_contain_all_tokens(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [*((i, " a" * (i * 7 % 150)) for i in range(300)), *edge_case_rows(20_000)]
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(PACKING_TOKENIZER, text)
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    crc32(ids[start:end]),
                    ids[start:end],
                )
            )
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(PACKING_TOKENIZER), 64, with_ids=True
    ).collect()
    assert_rows([row[:6] for row in packed], expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(64 - n for n in sequence_lengths.values()) == reference_packing_gaps(
        [row.length for row in packed], 64
    )


@pytest.mark.parametrize("n_ids", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize(
    "kind", ["constant", "uniform", "skewed", "periodic", "surprising"]
)
def test_block_encoding_round_trips(kind, n_ids):
    rng = np.random.default_rng(n_ids)
    ids = {
        "constant": np.full(n_ids, MAX_ID),
        "uniform": rng.integers(MAX_ID + 1, size=n_ids),
        "skewed": rng.zipf(1.3, n_ids) % 50_000,
        "periodic": np.arange(n_ids) % 7,
        "surprising": np.where(
            rng.random(n_ids) < 0.002, rng.integers(900, size=n_ids), 1000
        ),
    }[kind]
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    order0_ids = rng.geometric(0.5, 60_000)
    order1_ids = np.resize(rng.permutation(256), 60_000)
    order2_ids = np.resize(
        [symbol for a in range(16) for b in range(16, 32) for symbol in (a, b)], 60_000
    )
    for ids, max_bits_per_id in (
        (order0_ids, 2.4),
        (order1_ids, 0.5),
        (order2_ids, 0.6),
    ):
        assert 8 * len(encode_block(ids)) / len(ids) < max_bits_per_id


def test_corruption_of_any_byte_is_detected():
    block = encode_block(np.arange(50))
    # Deliberately corrupt the block by flipping one bit in each byte in turn.
    flipped = (
        block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :]
        for pos in range(len(block))
    )
    for corrupted in (*flipped, block[:-1], b""):
        with pytest.raises(InvalidInputError):
            decode_block(corrupted)


def test_token_files_round_trip_in_doc_id_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [*((i * 37 % 101, prose(i, i)) for i in range(101)), *edge_case_rows(20_000)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        output_dir,
        tokenizer_path(STORAGE_TOKENIZER),
        block_ids=3000,
    )
    assert (
        spark.read.parquet(output_dir)
        .filter("start > 0")
        .select("part")
        .distinct()
        .count()
        > 1
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, reference_token_ids(STORAGE_TOKENIZER, text)) for doc_id, text in rows
    ]
    assert_rows(
        [(row.doc_id, *row[2:]) for row in actual],
        [(i, len(ids), crc32(ids), ids) for i, ids in expected],
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


@pytest.mark.parametrize(
    ("files", "in_order"),
    [
        ([[7, 8, 9, 10, 11], [-3, 0, 2], [4]], True),
        ([[1, 3], [2, 4]], False),
        ([[1, 2, 5, 4]], False),
        ([[1, 2], [2, 3]], False),
        ([[None, 1]], False),
    ],
)
def test_presorted_input_skips_shuffle_without_changing_output(
    spark, configure, tmp_path, caplog, files, in_order
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    for file_index, doc_ids in enumerate(files):
        write_table(
            tmp_path / f"documents.parquet/{file_index}.parquet",
            "doc_id text",
            [(i, "a b") for i in doc_ids],
        )
    assert (
        is_sorted_by_id(spark.read.parquet(str(tmp_path / "documents.parquet")))
        == in_order
    )
    ids = reference_token_ids(STORAGE_TOKENIZER, "a b")
    sorted_doc_ids = sorted(sum(files, []), key=lambda i: (i is not None, i))
    assert_rows(
        stored_tokens(spark, str(tmp_path)),
        [(i, 3 * n, 3, crc32(ids)) for n, i in enumerate(sorted_doc_ids)],
    )
    assert "written again" not in caplog.text


@pytest.mark.parametrize(
    ("n_tasks", "block_ids"),
    [(2, 1000), (1, 1000), (1, 1)],
    ids=["parts overlap", "a block falls", "blocks fall"],
)
def test_offsets_are_correct_when_spark_reorders_input_files(
    spark, configure, tmp_path, caplog, n_tasks, block_ids
):
    # Spark packs the largest files into partitions first, so the middle file is read last.
    texts = [prose(0, 30), "a", prose(2, 20)]
    for doc_id, text in enumerate(texts):
        write_table(
            tmp_path / f"documents/{doc_id}.parquet", "doc_id text", [(doc_id, text)]
        )
    docs = spark.read.parquet(str(tmp_path / "documents"))
    output_dir = str(tmp_path / "tokens")
    assert is_sorted_by_id(docs)
    configure("spark.sql.files.minPartitionNum", n_tasks)
    write_token_files(
        docs,
        output_dir,
        tokenizer_path(STORAGE_TOKENIZER),
        block_ids=block_ids,
        presorted=True,
    )
    assert "written again" in caplog.text
    starts = np.cumsum(
        [0, *(len(reference_token_ids(STORAGE_TOKENIZER, text)) for text in texts[:-1])]
    )
    assert_rows(
        read_token_files(spark, output_dir).select("doc_id", "start"),
        enumerate(starts.tolist()),
    )


def test_empty_table_returns_no_rows_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    docs = documents(spark, [])
    output_dir = str(tmp_path / "tokens")
    assert pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).collect() == []
    write_token_files(docs, output_dir, tokenizer_path(STORAGE_TOKENIZER))
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, output_dir, tokenizer_path(STORAGE_TOKENIZER))
