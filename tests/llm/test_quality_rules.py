"""Tests for quality rules: text counts, quantile sketches and adaptive thresholds."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from nightledger.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    Signal,
    quality_verdicts,
    compute_text_counts,
)
from nightledger.llm.sql import BASE_QUALITY_COUNTS
from tests.llm.support import (
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def test_counts_match_sql_and_high_quality_documents_are_retained(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "failed_signals"), BASE_QUALITY_COUNTS, sample_dir
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rate = avg(col("kept").cast("int"))
    pass_rate_by_label = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(pass_rate)
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1


def test_text_counts_match_expected_values(spark):
    texts = [
        "a b c d a b c",
        "x x x x",
        "é#\n \né#\né# \n\né#",
        "a b\ta b",
        "a b c A b c",
        None,
    ]
    counts_df = (
        compute_text_counts(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert counts_df.collect() == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (4, 8, 4, 2, 4),
        (4, 4, 0, 0, 0),
        (6, 6, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    assert "Python" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 60).replace(" ", "# ")

    rows = [(doc_id, generate_text(doc_id, 60), "en", "web") for doc_id in range(80)]
    rows += [
        (doc_id, generate_text(doc_id, 60, syllables=6), "de", "web")
        for doc_id in range(100, 112)
    ]
    rows += [
        (doc_id, generate_symbol_heavy_text(doc_id), "en", "manuals")
        for doc_id in range(200, 212)
    ]
    test_rows = [
        (901, generate_symbol_heavy_text(1), "en", "web"),
        (902, generate_symbol_heavy_text(1), "en", "manuals"),
        (903, generate_text(1, 60, syllables=6), "en", "web"),
        (904, generate_text(1, 60, syllables=6), "de", "web"),
        (
            905,
            generate_text(1, 60, syllables=6),
            "de",
            "too small, so judged as German",
        ),
        (
            906,
            generate_text(1, 60, syllables=6),
            None,
            "too small, so judged as the corpus",
        ),
    ]
    report_df = QualityRules(min_documents=10).report(
        make_documents_df(spark, rows + test_rows)
    )
    rejected = dict(
        report_df.filter("NOT kept").select("doc_id", "failed_signals").collect()
    )
    assert rejected == {901: ["symbols"], 903: ["word_length"], 906: ["word_length"]}


def test_merged_sketches_estimate_quartiles_within_relative_error(spark):
    values = np.random.default_rng(1).lognormal(3, 1, 2000).round(2).tolist()
    counts_df = spark.createDataFrame(
        [("en", "web", value, 1, i % 2) for i, value in enumerate(values)],
        "lang string, source string, amount double, one int, half int",
    )
    rules = QualityRules(
        signals=[Signal("amount", "amount", "one", 0, two_sided=True)], reach=0
    )
    partial_sketches = [
        rules.sketches(counts_df.filter(col("half") == half)) for half in (0, 1)
    ]
    bounds = (
        rules.thresholds(partial_sketches[0].union(partial_sketches[1]))
        .first()
        .fences["amount"]
    )
    exact_quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    assert list(bounds) == pytest.approx(exact_quartiles, rel=rules.relative_error)


def test_handles_edge_case_rows_and_empty_input(spark):
    # Both limits are inclusive: at least 50 words, and at most 50% repeated words.
    half_repeated_text = " ".join(
        [generate_text(5, 25), generate_text(6, 50), generate_text(5, 25)]
    )
    rows = [
        *make_edge_case_rows(),
        (103, generate_text(4, 49)),
        (104, generate_text(4, 50)),
        (105, half_repeated_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = QualityRules(reach=10).filter(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected_ids = [100, 101, 101, 102, None, 104, 105]
    assert sort_for_comparison(
        filtered_df.select("doc_id").collect()
    ) == sort_for_comparison((doc_id,) for doc_id in expected_ids)
    blank_text_report_df = QualityRules().report(docs_df.filter("doc_id < 3"))
    assert blank_text_report_df.select("n_words", "kept").collect() == [(0, False)] * 3
    assert QualityRules().report(make_documents_df(spark, [])).isEmpty()
