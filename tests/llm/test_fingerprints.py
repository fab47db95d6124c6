"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from nightledger.llm.batches import to_code_points
from nightledger.llm.fingerprints import OrderMinHash
from nightledger.llm.hashing import mix64, ngram_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_signature(text: str, minhash: OrderMinHash) -> str:
    """Compute a signature naively by sorting all occurrence-numbered k-mers for each part."""

    def hash32(values, length) -> int:
        return int(ngram_hashes(np.array(values, np.uint64), length)[0]) >> 32

    k = min(minhash.k, len(text))
    occurrences = Counter()
    kmers = []
    for position in range(len(text) - k + 1):
        kmer = text[position : position + k]
        occurrence_key = np.array(
            [hash32(to_code_points(kmer), k) << 32 | occurrences[kmer]], np.uint64
        )
        kmers.append((position, int(mix64(occurrence_key)[0]) >> 32))
        occurrences[kmer] += 1
    parts = []
    for origin in range(0, 2**32, 2**32 // minhash.parts):
        in_hash_order = sorted(kmers, key=lambda kmer: (kmer[1] - origin) % 2**32)
        in_text_order = sorted(
            (in_hash_order * minhash.tuple_size)[: minhash.tuple_size]
        )
        parts.append(hash32([value for _, value in in_text_order], minhash.tuple_size))
    return "".join(f"{part:08x}" for part in parts)


def likeness(
    spark, minhash: OrderMinHash, text: str, candidates: list[str]
) -> list[float]:
    similarity_col = minhash.likeness(
        minhash.fingerprint("text"), lit(minhash.signature(text))
    )
    rows = (
        make_documents_df(spark, enumerate(candidates))
        .select("doc_id", similarity_col)
        .collect()
    )
    return [similarity for _, similarity in sorted(rows)]


@pytest.mark.parametrize(
    "minhash", [OrderMinHash(), OrderMinHash(k=2, tuple_size=3, parts=16)]
)
def test_signatures_match_reference_implementation(minhash):
    for text in [*EDGE_CASE_TEXTS[1:], "ab" * 50, generate_text(1, 100)]:
        assert minhash.signature(text) == reference_signature(text, minhash)


def test_similarity_decreases_with_edit_count(spark):
    text, edited_texts = generate_text(1, 1000), []
    for num_edits in (0, 10, 100, 400):
        positions = set(random.Random(num_edits).sample(range(len(text)), num_edits))
        edited_texts.append(
            "".join("#" if n in positions else c for n, c in enumerate(text))
        )
    identical, few_edits, more_edits, many_edits, unrelated = likeness(
        spark, OrderMinHash(), text, [*edited_texts, generate_text(2, 1000)]
    )
    assert 1 == identical >= few_edits > 0.85 > more_edits > many_edits > unrelated == 0


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    passages = [generate_text(seed, 100) for seed in range(20)]
    text = " ".join(passages)
    variants = [" ".join(reversed(passages)), " ".join(passages * 3)]
    reversed_score, tripled_score = likeness(spark, OrderMinHash(), text, variants)
    assert reversed_score < 0.2 and tripled_score < 0.3
    assert likeness(spark, OrderMinHash(tuple_size=1), text, variants)[0] > 0.85


def test_handles_edge_case_rows_and_empty_input(spark):
    minhash = OrderMinHash()
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    fingerprints = docs_df.select("doc_id", minhash.fingerprint("text")).collect()
    assert sort_for_comparison(fingerprints) == sort_for_comparison(
        (n, minhash.signature(text or "")) for n, text, *_ in make_edge_case_rows()
    )
    assert (
        len({signature for _, signature in fingerprints})
        == len(make_edge_case_rows()) - 2
    )
    assert make_documents_df(spark, []).select(minhash.fingerprint("text")).isEmpty()
