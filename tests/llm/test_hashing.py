"""Tests for the helpers shared by all corpus operators."""

import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nightledger.llm.batches import iter_text_slices, flatten_utf8
from nightledger.llm.corpus import WORD_PATTERN, stored, with_offsets
from nightledger.llm.hashing import build_byte_class_table, word_hashes


@settings(database=None, deadline=None)
@given(
    st.lists(st.text(alphabet="aab\x00é \n\x1c", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    hashes, offsets = word_hashes(*flatten_utf8(sliced), build_byte_class_table())
    words_per_text = [re.findall(WORD_PATTERN, text) for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    pairs = set(zip(itertools.chain(*words_per_text), hashes.tolist()))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes.tolist()))


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["x" * size for size in (0, 400_000, 400_000, 3_000_000, 1, 0)])
    slices = list(iter_text_slices(texts))
    assert len(slices) > 2 and pa.concat_arrays([texts[s] for s in slices]) == texts
    assert not list(iter_text_slices(texts[:0]))


def test_offsets_accumulate_across_range_partitions(spark):
    offsets_df = with_offsets(spark.range(200).repartition(5), ["id"], col("id"))
    assert sorted(offsets_df.collect()) == [(n, n * (n - 1) // 2) for n in range(200)]


def test_stored_preserves_session_compression_codec(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert stored(spark.range(3), "numbers").count() == 3
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec
