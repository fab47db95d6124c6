"""Token counts cached by content digest, to avoid tokenizing the same text twice."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, xxhash64

from nightledger.filesystem import SharedPath
from nightledger.llm.batches import Kernel, map_text_batches
from nightledger.llm.corpus import lean_step, read_table, stored, valid_text
from nightledger.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, Vocabulary
from nightledger.operators.skew import salted_join
from nightledger.runtime import create_scratch_dir

CONTEXT_TOKENS = 4096

_CACHE_SCHEMA = "content_digest string, n_tokens bigint"


@dataclass(frozen=True)
class TokenCountCache:
    """Caches token counts in Parquet under ``folder``, keyed by content and tokenizer digests.

    The table is partitioned by tokenizer digest, so a new vocabulary or library version never
    reads stale counts. It is append-only; duplicate entries from concurrent runs are identical
    and are deduplicated on lookup.

    ``normalise`` is applied before both hashing and counting. By default it only replaces null
    with an empty string and repairs invalid UTF-8, as anything more would alter tokenizer input.
    """

    folder: str
    vocabulary: Vocabulary
    normalise: Callable[[Column], Column] = valid_text

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, adding misses to the cache.

        Texts are not truncated, and null or empty text has zero tokens. Duplicate rows and rows
        with a null id each produce an output row. Other columns are ignored, and empty input
        returns an empty result.
        """
        normalized = docs.select("doc_id", self.normalise(col("text")).alias("content"))
        hashed_docs = normalized.withColumns(
            {"content_digest": sha2("content", 256), "holder": xxhash64("doc_id")}
        )
        n_bytes = octet_length("content").cast("bigint")
        digests = stored(
            hashed_docs.withColumn("n_bytes", n_bytes).drop("content"), "digests"
        )
        self._add_misses(hashed_docs, digests)
        lookup_keys = digests.select("content_digest").distinct()
        cached = self.entries(docs.sparkSession).join(
            lookup_keys, "content_digest", "left_semi"
        )
        # Materialize the counts so the join reads plain scans and Spark can split skewed keys.
        counts = cached.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )
        counts = stored(counts, "counts")
        doc_counts = salted_join(
            digests, counts, "content_digest", spread_by=["doc_id"]
        )
        return doc_counts.select("doc_id", "n_bytes", "n_tokens")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read the cached counts for this tokenizer."""
        paths = [self._partition] if SharedPath(spark, self._partition).exists() else []
        return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)

    @property
    def _partition(self) -> str:
        return f"{self.folder}/tokenizer_digest={self.vocabulary.digest}"

    def _add_misses(self, hashed_docs: DataFrame, digests: DataFrame) -> None:
        """Tokenize uncached texts and append their counts to the cache.

        Misses are identified from digests alone. Each text is then read from one representative
        document, so a large group of duplicates neither skews a task nor is encoded twice.
        """
        misses = (
            digests.groupBy("content_digest")
            .agg(F.min("holder").alias("holder"))
            .join(self.entries(hashed_docs.sparkSession), "content_digest", "left_anti")
        )
        misses = stored(misses, "misses")
        if misses.isEmpty():
            return
        texts = hashed_docs.join(misses, misses.columns, "left_semi").dropDuplicates(
            misses.columns
        )
        n_tokens = map_text_batches(
            "content", partial(_make_token_count_kernel, self.vocabulary), "bigint"
        )
        with lean_step(hashed_docs.sparkSession):
            new_entries = texts.select("content_digest", n_tokens.alias("n_tokens"))
            new_entries.write.mode("append").parquet(self._partition)


def _make_token_count_kernel(vocabulary: Vocabulary) -> Kernel:
    encode = vocabulary.load().encode
    return lambda texts: pa.array(
        [len(encode(text)) for text in texts.to_pylist()], pa.int64()
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer: str = SENTENCEPIECE_MODEL_FILE,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, setting ``over_limit`` above ``limit`` tokens.

    If no persistent ``cache_dir`` is given, the cache starts empty in a scratch directory.
    """
    cache_path = cache_dir or create_scratch_dir(spark, "token-counts")
    cache = TokenCountCache(cache_path, Vocabulary.read(spark, tokenizer))
    counts = cache.count(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)
