"""Tests for token counts against the reference tokenizers and for the token count cache."""

import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightledger.llm.token_counts import TokenCountCache, document_token_counts
from nightledger.llm.vocabularies import (
    TOKENIZER_DIR_ENV_VAR,
    SENTENCEPIECE_MODEL_FILE,
    Vocabulary,
)
from tests.llm.support import (
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def test_sample_counts_match_sentencepiece(spark, sample_dir):
    reference = SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        n_tokens = len(reference.encode(doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 4096)
        )
    assert sort_for_comparison(
        document_token_counts(spark, sample_dir).collect()
    ) == sort_for_comparison(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, piece_model
):
    # Seed the cache with an incorrect count to verify that cache hits are not re-encoded.
    partition_dir = tmp_path / f"tokenizer_digest={piece_model.digest}"
    partition_dir.mkdir()
    entry = {"content_digest": hashlib.sha256(b"known").hexdigest(), "n_tokens": 999}
    pq.write_table(pa.Table.from_pylist([entry, entry]), partition_dir / "seed.parquet")
    cache = TokenCountCache(str(tmp_path), piece_model)
    docs_df = make_documents_df(
        spark, [(1, "known"), (2, "new text"), (2, "new text"), (3, "new text")]
    )
    expected = [(1, 5, 999), (2, 8, 2), (2, 8, 2), (3, 8, 2)]
    assert sorted(cache.count(docs_df).collect()) == expected
    assert cache.entries(spark).count() == 3
    files_before = sorted(tmp_path.rglob("*"))
    assert sorted(cache.count(docs_df).collect()) == expected
    assert sorted(tmp_path.rglob("*")) == files_before

    bpe_vocabulary = Vocabulary.read(spark, "byte_bpe_50k.json")
    lowercase_cache = TokenCountCache(str(tmp_path), bpe_vocabulary, normalise=lower)
    texts = ["known", "KNOWN", "a<|endoftext|>b"]
    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counts = (
        lowercase_cache.count(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in counts] == [
        len(reference.encode(text.lower())) for text in texts
    ]
    assert lowercase_cache.entries(spark).count() == 2


def test_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, piece_model, small_hot_keys
):
    rows = [*make_edge_case_rows(), *((doc_id, "copy") for doc_id in range(200, 300))]
    encode = piece_model.load().encode
    cache = TokenCountCache(str(tmp_path), piece_model)
    assert cache.count(make_documents_df(spark, [])).isEmpty()
    counts = cache.count(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    assert sort_for_comparison(counts) == sort_for_comparison(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )
