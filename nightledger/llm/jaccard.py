"""Exact Jaccard similarity self-join on word n-grams, used for near-duplicate removal.

Each stage reduces the input to the next without dropping any match:

1. *Prefilter.* Prune documents with too many corpus-unique shingles to match any other.
2. *Deduplicate.* Merge identical sets. Then group equal-sized sets that differ only in unique
   shingles (e.g. pages from one template) into one *shape*, since they have the same matches.
3. *Block.* Partition the remaining sets into blocks of bounded size, co-locating similar sets.
   Route each set to candidate blocks by prefix filtering on its rarest shingles.
4. *Match.* Probe each block's :class:`SetIndex` using set-relation skipping. Links are counted
   within the task, and only a spanning forest of them is emitted.

Shingles are compared by 64-bit hashes, and sets by 128-bit digests of those hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    first,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    flatten_list_array,
    iter_sorted_groups,
    map_text_batches,
    offsets_to_parent_indices,
    find_run_starts,
    to_list_array,
    flatten_utf8,
)
from nightledger.llm.corpus import (
    read_table,
    stored,
    valid_text,
    row_struct,
    with_offsets,
)
from nightledger.llm.hashing import build_byte_class_table, ngram_hashes, word_hashes
from nightledger.llm.set_index import SetIndex, JaccardThreshold
from nightledger.operators.graph import connected_components
from nightledger.operators.rows import bloom_semi_join
from nightledger.operators.skew import salted_join, repartition_without_coalescing
from nightledger.runtime import frees_scratch

_BYTE_CLASSES = build_byte_class_table()
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The prefilter samples this multiple of the fraction of shingles that a match may be missing.
_PREFILTER_MARGIN = 1.6
_TILE_BITS = 24
_LINKS_SCHEMA = pa.schema(dict.fromkeys(["shape_id", "other", "partners"], pa.int64()))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-gram sets have Jaccard similarity >= ``percent``.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is one shingle.
    Null or blank text has no shingles and matches nothing. The ``percent`` threshold is
    inclusive. Rows are deduplicated by ``doc_id``, keeping one with the maximum text, and rows
    with a null ID are excluded from matching. Empty input produces empty output.

    ``block_shingles`` limits each task's index size to within one set, and ``tile_probes`` limits
    the number of sets probed against that index. Neither affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 2**17
    tile_probes: int = 2_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` and match count (``n_links``).

        The ``component_id`` is the smallest ``doc_id`` in the connected component.
        """
        return frees_scratch(self._components)(
            docs.sparkSession, _deduplicate_by_id(docs)
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-ID document per component and all null-ID rows, with all columns."""
        unique_docs = _deduplicate_by_id(docs)
        components = frees_scratch(self._components)(docs.sparkSession, unique_docs)
        duplicate_ids = components.where("doc_id != component_id").select("doc_id")
        deduplicated = unique_docs.select("doc_id", row_struct()).join(
            duplicate_ids, "doc_id", "left_anti"
        )
        return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))

    def _components(self, _: SparkSession, docs: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", "text")
        singletons = stored(self._loners(texts), "loners")
        candidate_ids = stored(
            texts.select("doc_id").join(singletons, "doc_id", "left_anti"), "wanted"
        )
        candidates = bloom_semi_join(texts, candidate_ids, "doc_id").join(
            candidate_ids, "doc_id", "left_semi"
        )
        members = stored(
            self._shingled(candidates).withColumn("digest", _digest()), "members"
        )
        sets = (
            members.where("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("set_id"),
                count("*").alias("copies"),
                first("tokens").alias("tokens"),
            )
        )
        sets = stored(sets, "sets")
        set_results = stored(self._set_results(sets), "set-results")
        members = members.select("doc_id", "size", "digest")
        doc_results = salted_join(
            members, set_results, "digest", "left", spread_by=["doc_id"]
        )
        return doc_results.unionByName(singletons, allowMissingColumns=True).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def _shingled(self, texts: DataFrame, fraction: float = 1.0) -> DataFrame:
        """Return each shingle set's ``size`` and its ``tokens`` in a fraction of the hash range."""
        max_hash = min(int((fraction - 0.5) * 2**64), 2**63 - 1)
        kernel = partial(shingle_sets, words=self.shingle_words, highest=max_hash)
        sets = map_text_batches(
            "text", lambda: kernel, "size bigint, tokens array<bigint>"
        )
        return texts.select("doc_id", sets.alias("set")).select("doc_id", "set.*")

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``size`` of documents that provably have no match.

        Hashing is deterministic, so document frequencies within a hash range are exact. They give
        a lower bound on a document's corpus-unique shingles at a fraction of a full count's cost.
        """
        sets = self._shingled(texts, _PREFILTER_MARGIN * (1 - self.percent / 100))
        doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "size")]
        return (
            sets.select("doc_id", "size", explode_outer("tokens").alias("token"))
            .groupBy("token")
            .agg(count("token").alias("holders"), *doc_aggs)
            .where("holders = 1")
            .groupBy("doc_id", "size")
            .agg(count("*").alias("own"))
            .where(~self._may_link(col("size") - col("own")))
            .drop("own")
        )

    def _set_results(self, sets: DataFrame) -> DataFrame:
        """Compute ``component_id`` and ``n_links`` for each distinct set, keyed by ``digest``."""
        shared_tokens = stored(
            self._shared_parts(sets).withColumn("shape", _digest()), "shared-parts"
        )
        shapes = shared_tokens.groupBy("shape", "size").agg(
            F.min("set_id").alias("shape_id"),
            F.sum("copies").alias("documents"),
            first("tokens").alias("tokens"),
        )
        # Similar sets usually share their minimum hash, so sorting by it co-locates them.
        shapes = shapes.withColumn("smallest", array_min("tokens"))
        shapes = with_offsets(
            shapes, ["smallest", "size", "shape_id"], F.size("tokens")
        )
        links = stored(self._links(shapes), "links")
        match_counts = links.groupBy("shape_id").agg(
            F.sum("partners").alias("partners")
        )
        edges = links.where("other IS NOT NULL").selectExpr("shape_id AS node", "other")
        roots = connected_components(edges).withColumnRenamed("node", "shape_id")

        links_within_shape = self._links_with_equal_size(F.size("tokens"))
        is_linked = links_within_shape | col("partners").isNotNull()
        shape_results = (
            shapes.join(match_counts, "shape_id", "left")
            .join(roots, "shape_id", "left")
            .select(
                "shape",
                when(is_linked, coalesce("root", "shape_id")).alias("root"),
                when(links_within_shape, col("documents")).alias("twins"),
                "partners",
            )
        )
        set_results = salted_join(
            shared_tokens.select("set_id", "shape"),
            shape_results,
            "shape",
            spread_by=["set_id"],
        )
        return sets.join(set_results, "set_id", "left").select(
            "digest",
            coalesce("root", "set_id").alias("component_id"),
            (coalesce("twins", "copies") - 1 + coalesce("partners", lit(0))).alias(
                "n_links"
            ),
        )

    def _shared_parts(self, sets: DataFrame) -> DataFrame:
        """Return the shared ``tokens``, rarest first, of each set with enough of them to match."""
        postings = sets.select("set_id", explode("tokens").alias("token"))
        token_counts = (
            postings.groupBy("token")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        shared_postings = salted_join(
            postings, stored(token_counts, "counts"), "token", spread_by=["set_id"]
        )
        sorted_tokens = sort_array(collect_list(struct("holders", "token")))["token"]
        return (
            repartition_without_coalescing(shared_postings, "set_id")
            .groupBy("set_id")
            .agg(sorted_tokens.alias("tokens"))
            .join(sets.select("set_id", "size", "copies"), "set_id")
            .where(self._may_link(F.size("tokens")))
        )

    def _links(self, shapes: DataFrame) -> DataFrame:
        """Return each shape's partial match counts (``partners``) and edges to ``other`` shapes."""
        shapes = shapes.withColumn("block", expr(f"offset DIV {self.block_shingles}"))
        routes = stored(self._routes(shapes), "routes")
        tile_counts = routes.groupBy("block").agg(
            ceil(count("*") / self.tile_probes).alias("tiles")
        )
        tile_counts = stored(tile_counts, "tiles")
        payload_cols = ["shape_id", "size", "documents", "tokens", "offset"]
        first_tile = shiftleft("block", _TILE_BITS)
        block_tiles = explode(sequence(first_tile, first_tile + col("tiles") - 1))
        probe_tile = first_tile + pmod(xxhash64("shape_id"), "tiles")
        build_side = shapes.join(tile_counts, "block").select(
            block_tiles.alias("tile"), *payload_cols
        )
        tile_assignments = routes.join(tile_counts, "block").select(
            probe_tile.alias("tile"), "shape_id"
        )
        probe_side = tile_assignments.join(shapes, "shape_id").select(
            "tile", *payload_cols
        )
        tile_rows = build_side.withColumn("probe", lit(0)).union(
            probe_side.withColumn("probe", lit(1))
        )
        return (
            repartition_without_coalescing(tile_rows, "tile")
            .sortWithinPartitions("tile", "probe", "offset")
            .mapInArrow(
                partial(_match_tiles, JaccardThreshold(self.percent)),
                from_arrow_schema(_LINKS_SCHEMA),
            )
        )

    def _routes(self, shapes: DataFrame) -> DataFrame:
        """Map each shape to the blocks that may contain a match preceding it in size order."""
        sort_key = struct("size", "shape_id")
        prefix_len = F.size("tokens") - expr(f"({self.percent} * size - 1) DIV 100")
        prefix_tokens = posexplode(F.slice("tokens", 1, prefix_len.cast("int"))).alias(
            "place", "token"
        )
        postings = shapes.withColumn("shared", F.size("tokens")).select(
            "shape_id", "size", "block", "shared", prefix_tokens
        )
        inverted_index = (
            postings.where(self._links_with_equal_size(col("shared") - col("place")))
            .groupBy("token", "block")
            .agg(F.min(sort_key).alias("first"), F.max("size").alias("largest"))
        )
        candidates = salted_join(
            postings.select("shape_id", "size", "token"),
            stored(inverted_index, "directory"),
            "token",
            spread_by=["shape_id"],
            where=(col("first") < sort_key) & self._may_link(col("largest")),
        )
        return candidates.select("shape_id", "block").distinct()

    def _may_link(self, overlap: Column) -> Column:
        return 100 * overlap.cast("bigint") >= self.percent * col("size")

    def _links_with_equal_size(self, overlap: Column) -> Column:
        return 100 * overlap.cast("bigint") >= self.percent * (
            2 * col("size") - overlap
        )


def shingle_sets(texts: pa.Array, words: int, highest: int) -> pa.StructArray:
    """Return each text's distinct shingle count and its sorted shingle hashes up to ``highest``."""
    data, offsets = flatten_utf8(texts)
    hashes, offsets = word_hashes(_LOWER_CASE[data], offsets, _BYTE_CLASSES)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded = np.zeros(len(hashes) + words * len(texts), np.uint64)
    padded[np.arange(len(hashes)) + words * offsets_to_parent_indices(offsets)] = hashes
    shingles = ngram_hashes(padded, words).view(np.int64)
    sizes, tokens = [], []
    for i, (start, num_words) in enumerate(
        zip(offsets.tolist(), np.diff(offsets).tolist())
    ):
        start += words * i
        sorted_shingles = np.sort(
            shingles[start : start + min(num_words, max(1, num_words - words + 1))]
        )
        distinct = sorted_shingles[find_run_starts(sorted_shingles)]
        sizes.append(len(distinct))
        tokens.append(distinct[distinct <= highest])
    token_lists = to_list_array(
        np.concatenate(tokens), lengths_to_offsets([len(sample) for sample in tokens])
    )
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), token_lists], ["size", "tokens"]
    )


def _match_tiles(threshold: JaccardThreshold, batches: Batches) -> Batches:
    for _, tile in iter_sorted_groups(batches, "tile"):
        join_sides = iter_sorted_groups(tile, "probe")
        block = pa.concat_batches(list(next(join_sides)[1]))
        for _, probes in join_sides:
            links = pa.array(
                _match_block(block, probes, threshold), pa.struct(_LINKS_SCHEMA)
            )
            yield pa.RecordBatch.from_struct_array(links)


def _match_block(
    block: pa.RecordBatch, probes: Batches, threshold: JaccardThreshold
) -> Iterator[tuple]:
    """Probe a block and yield :data:`_LINKS_SCHEMA` rows, at most twice the tile's set count."""
    ids, sizes, doc_counts = (
        block[name].to_numpy() for name in ("shape_id", "size", "documents")
    )
    index = SetIndex(sizes, *flatten_list_array(block["tokens"]), threshold)
    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for batch in probes:
        tokens, offsets = flatten_list_array(batch["tokens"])
        probe_rows = zip(
            *(batch[name].to_pylist() for name in ("shape_id", "size", "documents"))
        )
        for (probe_id, size, probe_doc_count), start, end in zip(
            probe_rows, offsets, offsets[1:]
        ):
            matches = index.matches(size, tokens[start:end])
            matches = matches[(sizes[matches] < size) | (ids[matches] < probe_id)]
            if len(matches):
                match_counts[matches] += probe_doc_count
                yield probe_id, None, doc_counts[matches].sum()
                is_matched_root = np.bincount(roots[matches], minlength=len(ids)) > 0
                yield from ((probe_id, root_id, 0) for root_id in ids[is_matched_root])
                roots[is_matched_root[roots]] = roots[matches[0]]
    yield from ((ids[i], None, match_counts[i]) for i in np.flatnonzero(match_counts))


def _digest() -> Column:
    hashes = (F.hex(xxhash64(lit(seed), "size", "tokens")) for seed in (1, 2))
    return concat_ws("-", *hashes)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the max-text row per non-null ``doc_id``, shuffling text only if IDs are duplicated."""
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs_with_id
    max_text_row = max_by("row", "text").alias("row")
    rows = docs_with_id.select("doc_id", valid_text("text").alias("text"), row_struct())
    return rows.groupBy("doc_id").agg(max_text_row).select("row.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 80% on 5-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))
