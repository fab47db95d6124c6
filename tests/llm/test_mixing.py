"""Tests for source mixing against hand-computed targets and sort-based Pareto sampling."""

import itertools
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from nightledger.llm.corpus import WORD_PATTERN
from nightledger.llm.mixing import Mixture, fixed_weights, cyclic_weights, source_mix
from tests.llm.support import (
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_each_source_is_sampled_by_pareto_rank_up_to_its_target(spark, sample_dir):
    report = source_mix(spark, sample_dir).collect()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert {r.doc_id: r.size for r in report} == {
        doc["doc_id"]: len(re.findall(WORD_PATTERN, doc["text"])) for doc in docs
    }
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    total_target = sum(rows[0].target for rows in by_source.values())
    assert total_target == pytest.approx(1.5 * sum(row.size for row in report))

    for rows in by_source.values():
        full_epochs, quota = divmod(rows[0].target, rows[0].source_size)
        assert sum(row.inclusion * row.size for row in rows) == pytest.approx(quota)
        ranked = sorted(
            (row for row in rows if row.inclusion),
            key=lambda r: r.draw / (1 - r.draw) * (1 - r.inclusion) / r.inclusion,
        )
        cumulative_words = [0, *itertools.accumulate(row.size for row in ranked)]
        sample = ranked[
            : min(
                range(len(cumulative_words)),
                key=lambda n: abs(cumulative_words[n] - quota),
            )
        ]
        assert [row.copies for row in rows] == [
            full_epochs + (row in sample) for row in rows
        ]
        assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)

    repartitioned_df = make_documents_df(
        spark, (tuple(doc.values())[:4] for doc in docs)
    )
    assert sorted(
        Mixture(cyclic_weights()).report(repartitioned_df).collect()
    ) == sorted(report)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The weights are 3, 1, 2, 3 in source order. Of the 1,500-word budget, "B" is capped at 20.
    # The null source would get 740 of the other 1,480 but is capped at 600, leaving 880 to split 1:2.
    sizes = {"B": 10, "a": 390, "é": 300, None: 300}
    rows = [
        (n, generate_text(n, size), "en", source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    report_df = Mixture(cyclic_weights()).report(make_documents_df(spark, rows))
    expected = {"B": 20, "a": 880 / 3, "é": 1760 / 3, None: 600}
    assert dict(report_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_mixture_upsamples_rows_and_drops_unweighted_sources(spark):
    rows = [(n, generate_text(n, 10), "en", "abc"[n % 3]) for n in range(300)]
    mixed_df = Mixture(fixed_weights({"a": 1, "b": 5}), budget=0.6).apply(
        make_documents_df(spark, rows)
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 30, "b": 150}
    assert dict(mixed_df.distinct().groupBy("source").count().collect()) == {
        "a": 30,
        "b": 100,
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (200, None, "en", "silent")])
    )
    # The budget exceeds what the sources can supply, so every source reaches its cap.
    mixed_df = Mixture(cyclic_weights(), budget=5).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert sort_for_comparison(
        mixed_df.select("doc_id", "text", "lang", "source").collect()
    ) == sort_for_comparison(make_edge_case_rows() * 2)
    assert Mixture(cyclic_weights()).report(make_documents_df(spark, [])).isEmpty()
