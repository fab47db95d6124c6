"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from nightledger.runtime import materialize
from tests.llm.support import (
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write_corpus(output_dir, docs_df, labels: list[dict]) -> str:
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, piece_model):
    good_ids = range(1000, 1100)
    spam_ids = range(2000, 2030)
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_text(doc_id, 100), "en", "ab"[doc_id % 2])
            for doc_id in good_ids
        ),
    ]
    rows += [
        (doc_id, generate_text(doc_id, 100).replace("a ", "a BUY "))
        for doc_id in spam_ids
    ]
    rows += [
        (3000, generate_text(5, 100).replace(" ", "## ")),
        (3001, generate_text(1000, 104)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in good_ids)}
        for doc_id in (*good_ids[:80], *spam_ids[:25])
    ]
    data_dir = write_corpus(tmp_path, docs_df, labels)
    input_columns = docs_df.columns
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        assert docs_df.columns == input_columns
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])

    clean_ids = {None, 100, 101, 102, *good_ids}
    assert set(ids_by_stage[0]) == {*clean_ids, *spam_ids, 3001}
    assert set(ids_by_stage[1]) == {*clean_ids, 3001}
    assert set(ids_by_stage[2]) == clean_ids and len(ids_by_stage[2]) == len(clean_ids)
    assert (
        set(ids_by_stage[3]) <= clean_ids
        and max(map(ids_by_stage[3].count, clean_ids)) == 2
    )

    encode = piece_model.load().encode
    expected = [
        (doc_id, encode(text), True)
        for doc_id, text in docs_df.select("doc_id", "text").collect()
    ]
    assert sort_for_comparison(
        corpus_pipeline.run(spark, data_dir).drop("n_tokens").collect()
    ) == sort_for_comparison(expected)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_documents_df(spark, []), [])
    ).isEmpty()
