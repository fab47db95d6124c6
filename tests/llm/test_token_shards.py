"""Tests for token shards: permutation, lossless token stream round trips and resumable reads."""

import json
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightledger.llm.token_shards import (
    MANIFEST,
    ShardWriter,
    permute,
    read_sequences,
    training_shards,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def expected_token_stream(
    texts, vocabulary, sequence_length: int, end: int
) -> list[int]:
    encode = vocabulary.load().encode
    stream = [token for text in texts for token in (*encode(text or ""), end)]
    return stream + [end] * (-len(stream) % sequence_length)


def read_token_stream(shard_dir, index_rows) -> list[int]:
    sequences = list(read_sequences(str(shard_dir)))
    assert sorted(row.slot for row in index_rows) == list(range(len(sequences)))
    sorted_rows = sorted(index_rows, key=lambda row: row.sequence_no)
    return np.hstack([sequences[row.slot] for row in sorted_rows]).tolist()


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 256, 257, 10_000])
def test_permutation_is_bijective(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_shuffles_by_key_without_lookup_table():
    indices = np.arange(10_000)
    perm_a = permute(indices, 10_000, "one")
    perm_b = permute(indices, 10_000, "other")
    assert (
        np.abs(
            np.corrcoef([indices, perm_a, perm_b, np.roll(perm_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert permute(indices[77:79], 10_000, "one").tolist() == perm_a[77:79].tolist()
    assert 0 <= permute(np.array([10**15]), 10**15 + 1, "one")[0] <= 10**15


def test_sample_token_stream_round_trips(spark, sample_dir, tmp_path, byte_ranks):
    index_rows = training_shards(spark, sample_dir, str(tmp_path)).collect()
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert read_token_stream(tmp_path, index_rows) == expected_token_stream(
        texts, byte_ranks, 2048, end=50256
    )


def test_edge_case_rows_produce_identical_shards_regardless_of_partitioning(
    spark, tmp_path, byte_ranks
):
    rows = make_edge_case_rows()
    writer_options = dict(sequence_length=1000, sequences_per_shard=16, end_id=70_000)
    docs_df = make_documents_df(spark, rows)
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    writer = ShardWriter(byte_ranks, **writer_options)
    index_rows = writer.write(
        with_conflicting_columns(docs_df), str(first_dir)
    ).collect()
    ShardWriter(byte_ranks, **writer_options, waves=1).write(
        docs_df.coalesce(1), str(second_dir)
    )
    shards = {path.name: path.read_bytes() for path in first_dir.glob("*.bin")}
    assert len(shards) > 3 and shards == {
        p.name: p.read_bytes() for p in second_dir.glob("*.bin")
    }

    texts = [
        row[1] for row in sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    ]
    assert read_token_stream(first_dir, index_rows) == expected_token_stream(
        texts, byte_ranks, 1000, end=70_000
    )
    for row in index_rows:
        assert zlib.crc32(shards[row.file_name][row.byte_offset :][:4000]) == row.crc32
    all_sequences = [sequence.tolist() for sequence in read_sequences(str(first_dir))]
    for start_slot in (1, 16, 37, len(all_sequences) - 1, len(all_sequences)):
        assert [
            sequence.tolist() for sequence in read_sequences(str(first_dir), start_slot)
        ] == all_sequences[start_slot:]
    with pytest.raises(FileExistsError):
        writer.write(docs_df, str(first_dir))


def test_empty_input_writes_manifest_without_shards(spark, tmp_path, byte_ranks):
    assert (
        ShardWriter(byte_ranks)
        .write(make_documents_df(spark, []), str(tmp_path))
        .isEmpty()
    )
    assert json.loads((tmp_path / MANIFEST).read_text())["n_tokens"] == 0
    assert not list(read_sequences(str(tmp_path)))
