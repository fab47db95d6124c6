"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest

from nightledger.llm.batches import lengths_to_offsets
from nightledger.llm.corpus import WORD_PATTERN
from nightledger.llm.jaccard import JaccardJoin, near_duplicate_components
from nightledger.llm.set_index import SetIndex, JaccardThreshold
from nightledger.llm.sql import NEAR_DUPLICATE_COMPONENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def brute_force_components(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
        starts = range(max(1, len(words) - shingle_size + 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    adjacency = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if j != i and is_similar(left, right, threshold_pct)
        }
        for i, left in enumerate(shingle_sets)
    ]
    roots = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return [
        (n, len(shingle_sets[n]), roots[n], len(adjacency[n]))
        for n in range(len(shingle_sets))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate duplicates, near duplicates straddling the threshold, templates, a chain and boilerplate."""
    rng = random.Random(5)
    base_words = generate_text(1, 120).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ärger",
        "Ärger",
        *[" ".join(base_words)] * 60,
    ]
    for _ in range(90):
        words = base_words[: rng.randint(100, 120)]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["red", "green"])
        texts.append(" ".join(words))
    texts += [f"{generate_text(2, 60)} stamp{n}" for n in range(50)]
    # These variants are too dissimilar to match each other, but each matches the base text.
    texts += [
        generate_text(3, 44),
        *(f"{generate_text(3, 44)} {generate_text(n, 10)}" for n in range(100, 104)),
    ]
    texts += [f"{generate_text(4, 44)} {generate_text(n, 10)}" for n in range(200, 204)]
    texts += [
        " ".join(generate_text(5, 300).split()[start : start + 60])
        for start in range(0, 200, 5)
    ]
    texts += [f"{generate_text(n, 30)} {generate_text(6, 55)}" for n in range(300, 350)]
    rng.shuffle(texts)
    return texts


def test_components_match_reference_sql_on_sample_data(spark, sample_dir):
    components_df = near_duplicate_components(spark, sample_dir)
    assert_matches_sql(components_df, NEAR_DUPLICATE_COMPONENTS, sample_dir)


@pytest.mark.parametrize("length, percent", [(5, 80), (2, 55)])
def test_components_match_brute_force_with_small_blocks_and_hot_keys(
    spark, small_hot_keys, length, percent
):
    texts = make_near_duplicate_texts()
    join = JaccardJoin(length, percent, block_shingles=1500, tile_probes=25)
    components_df = join.components(make_documents_df(spark, enumerate(texts)))
    assert sorted(components_df.collect()) == brute_force_components(
        texts, length, percent
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_set_index_matches_brute_force_and_uses_derived_answers(percent):
    rng = random.Random(percent)
    deltas = (rng.sample(range(60), rng.randint(0, 9)) for _ in range(150))
    token_sets = [set(range(40)).symmetric_difference(delta) for delta in deltas]
    sizes = np.array([len(tokens) for tokens in token_sets[:100]])
    tokens = np.hstack([sorted(tokens) for tokens in token_sets[:100]])
    index = SetIndex(
        sizes, tokens, lengths_to_offsets(sizes), JaccardThreshold(percent)
    )
    for probe in [*token_sets, {1000}]:
        expected = [
            set_id
            for set_id, candidate in enumerate(token_sets[:100])
            if len(candidate) <= len(probe) and is_similar(probe, candidate, percent)
        ]
        assert index.matches(len(probe), np.array(sorted(probe))).tolist() == expected
    assert index.derived_answers > 0


def test_handles_edge_case_rows_and_empty_input(spark):
    long_near_duplicate = (103, generate_text(0, 60_100))
    rows = [
        *make_edge_case_rows(),
        long_near_duplicate,
        (104, generate_text(1, 80)),
        (105, "a"),
        (105, "b"),
        (None, generate_text(3, 80)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 102, 105, None, None]
    assert sort_for_comparison(
        deduplicated_df.select("doc_id").collect()
    ) == sort_for_comparison((n,) for n in expected)
    assert deduplicated_df.filter("doc_id = 105").first().text == "b"
    assert JaccardJoin().components(make_documents_df(spark, [])).isEmpty()
