"""Tests for SentencePiece encoding against the reference library and for round-trip decoding."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from nightledger.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode,
    encode,
    piece_encodings,
    tokenize_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aaeinst  \n\r\t.,=-01é東😀▁\x00",
    "the",
    "ing",
    " " * 7,
    "<s>",
    "====",
    "\U000e0001",
]


def test_bpe_token_ids_match_sentencepiece(piece_model):
    model_bytes = piece_model.content.value
    encoder = PieceEncoder(model_bytes)
    decoder = PieceDecoder(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    edge_case_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)

    @settings(database=None, deadline=None, max_examples=400)
    @given(st.lists(edge_case_strategy | st.text(), min_size=1, max_size=4))
    def check_encode_decode(texts):
        token_ids = encoder(pa.array(texts))
        assert token_ids.to_pylist() == [reference.encode(text) for text in texts]
        assert decoder(token_ids).to_pylist() == [
            text.replace("▁", " ") for text in texts
        ]

    check_encode_decode()


def test_unigram_model_selects_highest_scoring_segmentation(piece_model):
    # Reuse the vocabulary with synthetic log probabilities that decrease with token ID.
    model = sentencepiece_model_pb2.ModelProto.FromString(piece_model.content.value)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for token_id, piece in enumerate(model.pieces):
        piece.score = -math.log(10 * token_id + 1)
    encoder = PieceEncoder(model.SerializeToString())
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(seed, 20, 3) for seed in range(20)
    ]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert encoder(pa.array(texts)).to_pylist() == reference.encode(texts)

    scores = {piece.piece: piece.score for piece in model.pieces}

    def compute_best_score(word: str) -> float:
        split_points = (pos for pos in range(1, len(word) + 1) if word[:pos] in scores)
        return max(
            (
                scores[word[:pos]] + compute_best_score(word[pos:])
                for pos in split_points
            ),
            default=0,
        )

    for word in ("understanding", "thenthere", "aaaaaaaaa"):
        assert sum(scores[piece] for piece in encoder.segment(word)) == pytest.approx(
            compute_best_score(word)
        )


def test_merges_consecutive_unknown_characters_without_byte_fallback(piece_model):
    model = sentencepiece_model_pb2.ModelProto.FromString(piece_model.content.value)
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    texts = ["a\n\n\U000e0001b \n", "\n\n", "", "\n c"]
    model_bytes = model.SerializeToString()
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert PieceEncoder(model_bytes)(pa.array(texts)).to_pylist() == expected


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, sample_dir, piece_model
):
    reference = piece_model.load()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = {doc["doc_id"]: reference.encode(doc["text"]) for doc in docs}
    result = piece_encodings(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in result} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in result
    )


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, piece_model):
    (hello_id,), lead_byte_id = piece_model.load().encode("Hello"), 3 + 0xC3
    rows = [
        (0, None),
        (1, []),
        (2, [1, hello_id, None, 2]),
        (3, [hello_id, lead_byte_id]),
    ]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>")
    texts = dict(ids_df.select("n", decode("ids", piece_model)).collect())
    assert texts == {0: "", 1: "", 2: "Hello", 3: "Hello\ufffd"}


def test_handles_edge_case_rows_and_empty_input(spark, piece_model):
    rows = [*make_edge_case_rows(), (103, "ab" * 20_000)]
    reference = piece_model.load()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result = tokenize_documents(docs_df, piece_model).drop("n_tokens").collect()
    assert sort_for_comparison(result) == sort_for_comparison(
        (doc_id, reference.encode(text or ""), True) for doc_id, text, *_ in rows
    )
    decoded_df = docs_df.select(decode(encode("text", piece_model), piece_model))
    assert sort_for_comparison(decoded_df.collect()) == sort_for_comparison(
        (text or "",) for _, text, *_ in rows
    )
    assert tokenize_documents(make_documents_df(spark, []), piece_model).isEmpty()
