"""Pack chats into prefix trees so that turns shared between conversations are trained on once.

Conversations with a common prefix are merged into one sequence, a tree in depth-first order.
Each token keeps its position ID from the original conversation and attends only to its
ancestors, so model outputs match those from processing each conversation separately.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    get,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.llm.batches import Batches, find_run_starts
from nightledger.llm.chat_template import ChatTemplate
from nightledger.llm.corpus import get_shuffle_partitions, stored, valid_text
from nightledger.llm.vocabularies import Vocabulary
from nightledger.operators.rows import bloom_semi_join, union_all
from nightledger.operators.skew import salted_join, repartition_without_coalescing

Rows = Iterator[dict]

_INT_LIST_TYPE = pa.list_(pa.int32())
_INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_PATH_TYPE = pa.struct(
    {"path_id": pa.string(), "copies": pa.int64(), "intervals": _INTERVALS_TYPE}
)
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.string(),
        "token_ids": _INT_LIST_TYPE,
        "position_ids": _INT_LIST_TYPE,
        "loss_mask": pa.list_(pa.bool_()),
        "visible_until": _INT_LIST_TYPE,
        "paths": pa.list_(_PATH_TYPE),
    }
)
_UNPACKED_SCHEMA = pa.schema(
    {
        "tree_id": pa.string(),
        "path_id": pa.string(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
        "intervals": _INTERVALS_TYPE,
    }
)

_ROWS_PER_BATCH = 64
# Conversations with the same first turn share a task unless they would fill several trees anyway.
_OVERSIZED_BYTES_PER_TOKEN = 16


class PackedChats(NamedTuple):
    """Packed prefix ``trees`` and a ``members`` table mapping each ``conv_id`` to its ``path_id``.

    Each tree has per-token ``token_ids``, ``position_ids``, ``loss_mask`` and ``visible_until``:
    token i attends to token j if j <= i < visible_until[j]. ``paths`` lists the tree's distinct
    conversations, each with its occurrence count (``copies``) and the half-open token
    ``intervals`` that its last token attends to, ancestors first.
    """

    trees: DataFrame
    members: DataFrame


class _PrefixTreeBuilder:
    """Builds a prefix tree from conversations added in sorted (depth-first) order."""

    def __init__(self) -> None:
        self.token_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.paths = []
        # Turns of the most recently added conversation, and the token span of each.
        self.turns, self.spans = [], []

    def shared_turns(self, turns: list[dict]) -> int:
        return sum(
            1
            for _ in itertools.takewhile(lambda p: p[0] == p[1], zip(self.turns, turns))
        )

    def add(
        self,
        path: dict,
        prefix_len: int,
        encoded_turns: Iterable[tuple[list[int], list[bool]]],
    ) -> None:
        """Add a conversation, given token IDs and loss masks for turns after the shared prefix."""
        self.turns, self.spans = path["turns"], self.spans[:prefix_len]
        position = sum(map(len, self.spans))
        for ids, mask in encoded_turns:
            self.spans.append(
                range(len(self.token_ids), len(self.token_ids) + len(ids))
            )
            self.token_ids += ids
            self.loss_mask += mask
            self.position_ids += range(position, position + len(ids))
            position += len(ids)
        intervals = []
        for span in self.spans:
            if intervals and intervals[-1]["end"] == span.start:
                intervals[-1]["end"] = span.stop
            else:
                intervals.append({"start": span.start, "end": span.stop})
        self.paths.append(
            dict(path_id=path["path_id"], copies=path["copies"], intervals=intervals)
        )

    def row(self) -> dict:
        visible_until = np.zeros(len(self.token_ids), np.int32)
        for path in self.paths:
            for interval in path["intervals"]:
                visible_until[interval["start"] : interval["end"]] = path["intervals"][
                    -1
                ]["end"]
        return {
            "tree_id": self.paths[0]["path_id"],
            "visible_until": visible_until,
            **vars(self),
        }


@dataclass(frozen=True)
class ChatPacker:
    """Formats turns (``conv_id``, ``turn``, ``role``, ``text``) and packs them into prefix trees.

    When a tree would exceed ``max_tokens``, a new one is started that repeats the shared prefix.
    A conversation over the limit is never truncated: it gets its own tree and must fit in one row.
    Use a lossless vocabulary, such as a byte-level one.

    A null role or text is treated as empty. Null ``turn`` values sort last, ties are broken by
    role and then text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces no trees.
    """

    vocabulary: Vocabulary
    template: ChatTemplate = ChatTemplate()
    max_tokens: int = 8192

    def pack(self, turns: DataFrame) -> PackedChats:
        """Pack turns into trees, co-locating only conversations that share a first-turn digest.

        Every other conversation becomes its own tree, built lazily in the task that aggregates it.
        """
        message = struct(*(valid_text(name).alias(name) for name in ("role", "text")))
        # Wrap the join key in a struct to make the joins null-safe.
        turns = turns.select(
            struct("conv_id").alias("key"), "turn", message.alias("said")
        )
        first_turns = stored(_hash_first_turns(turns), "openings")
        shared_roots = stored(
            first_turns.groupBy("root").count().where("count > 1"), "common-roots"
        )
        mergeable_keys = salted_join(
            first_turns, shared_roots, "root", "left_semi", spread_by=["key"]
        )
        mergeable_keys = stored(mergeable_keys.select("key"), "alike")
        singleton_keys = first_turns.join(mergeable_keys, "key", "left_anti").groupBy(
            "key"
        )
        singleton_keys = stored(
            singleton_keys.agg(F.min("root").alias("path_id")), "alone"
        )

        mergeable = bloom_semi_join(turns, mergeable_keys, "key").join(
            mergeable_keys, "key", "left_semi"
        )
        mergeable = stored(_assemble_conversations(mergeable), "conversations")
        merged_trees = stored(self._grown(self._depth_first(mergeable)), "chat-trees")
        singletons = (
            turns.join(singleton_keys, "key")
            .groupBy("key", "path_id")
            .agg(_collect_sorted_turns())
        )
        trees = merged_trees.union(self._grown(singletons.withColumn("copies", lit(1))))
        members = union_all(
            df.select("key.conv_id", "path_id") for df in (mergeable, singleton_keys)
        )
        return PackedChats(trees, members)

    def read_back(self, trees: DataFrame) -> DataFrame:
        """Unpack trees into one row per path by following each path's attention intervals.

        Each row has the ``formatted`` text, original ``turns`` and mask-selected ``loss_text``.
        """
        unpack = partial(_unpack_prefix_trees, self.vocabulary, self.template)
        return _map_rows(
            trees.drop("position_ids", "visible_until"), unpack, _UNPACKED_SCHEMA
        )

    def _depth_first(self, conversations: DataFrame) -> DataFrame:
        """Return conversations with ``copies``, sorted so that shared prefixes are adjacent."""
        oversized_roots = (
            conversations.groupBy("root")
            .agg(
                (F.sum("bytes") > _OVERSIZED_BYTES_PER_TOKEN * self.max_tokens).alias(
                    "crowded"
                )
            )
            .where("crowded")
        )
        flagged = conversations.join(
            stored(oversized_roots, "crowded-roots"), "root", "left"
        )
        regular_paths = repartition_without_coalescing(
            flagged.where("crowded IS NULL"), "root"
        ).withColumn("copies", lit(1))
        # Range-partition by path to spread a skewed root across tasks but keep branches together.
        skewed_paths = (
            flagged.where("crowded")
            .groupBy("path_id")
            .agg(
                count("*").alias("copies"),
                *(first(c).alias(c) for c in ("path", "turns")),
            )
            .repartitionByRange(get_shuffle_partitions(flagged), "path")
        )
        return union_all(
            paths.sortWithinPartitions("path").select("path_id", "copies", "turns")
            for paths in (regular_paths, skewed_paths)
        )

    def _grown(self, paths: DataFrame) -> DataFrame:
        build_trees = partial(
            _build_prefix_trees, self.vocabulary, self.template, self.max_tokens
        )
        return _map_rows(
            paths.select("path_id", "copies", "turns"), build_trees, _TREE_SCHEMA
        )


def _hash_first_turns(turns: DataFrame) -> DataFrame:
    """Return each conversation's first-turn digest as ``root``, with multiple rows for ties."""
    turn_digests = collect_set(struct("turn", _turn_digest(col("said")).alias("root")))
    first_turns = F.filter(
        "outline", lambda item: item["turn"].eqNullSafe(col("first_turn"))
    )
    return (
        turns.groupBy("key")
        .agg(turn_digests.alias("outline"), F.min("turn").alias("first_turn"))
        .select("key", explode(first_turns["root"]).alias("root"))
    )


def _assemble_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation's ``turns`` and add ``path``, its ordered turn digests."""
    digests = transform("turns", lambda message: unhex(_turn_digest(message)))
    return (
        turns.groupBy("key")
        .agg(_collect_sorted_turns())
        .withColumns({"path": digests, "bytes": octet_length(to_json("turns"))})
        .withColumns({"root": get("path", 0), "path_id": sha2(to_json("path"), 256)})
    )


def _collect_sorted_turns() -> Column:
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", "said")))
    return sorted_turns["said"].alias("turns")


def _turn_digest(message: Column) -> Column:
    return sha2(
        concat_ws(" ", octet_length(message["role"]), message["role"], message["text"]),
        256,
    )


def _build_prefix_trees(
    vocabulary: Vocabulary, template: ChatTemplate, limit: int, paths: Rows
) -> Rows:
    get_codec = cache(vocabulary.load)
    tree = _PrefixTreeBuilder()

    def encode_turns(turns: list[dict]) -> list[tuple[list[int], list[bool]]]:
        return [
            template.encode_turn(turn["role"], turn["text"], get_codec())
            for turn in turns
        ]

    for _, group in itertools.groupby(paths, itemgetter("path_id")):
        path = next(group)
        path["copies"] += sum(duplicate["copies"] for duplicate in group)
        prefix_len = tree.shared_turns(path["turns"])
        new_turns = encode_turns(path["turns"][prefix_len:])
        within_limit = (
            len(tree.token_ids) + sum(len(ids) for ids, _ in new_turns) <= limit
        )
        if tree.paths and not (prefix_len and within_limit):
            yield tree.row()
            tree, prefix_len, new_turns = (
                _PrefixTreeBuilder(),
                0,
                encode_turns(path["turns"][:prefix_len]) + new_turns,
            )
        tree.add(path, prefix_len, new_turns)
    if tree.paths:
        yield tree.row()


def _unpack_prefix_trees(
    vocabulary: Vocabulary, template: ChatTemplate, trees: Rows
) -> Rows:
    render = partial(template.render, codec=vocabulary.load())
    for tree in trees:
        for path in tree["paths"]:
            indices = np.hstack(
                [np.arange(span["start"], span["end"]) for span in path["intervals"]]
            )
            ids = tree["token_ids"][indices]
            mask = tree["loss_mask"][indices]
            run_starts = find_run_starts(mask)
            loss_runs = itertools.compress(
                np.split(ids, run_starts[1:]), mask[run_starts]
            )
            formatted = render(ids)
            yield {
                **path,
                "tree_id": tree["tree_id"],
                "formatted": formatted,
                "turns": list(template.parse(formatted)),
                "loss_text": "".join(
                    template.unescape(render(run)) for run in loss_runs
                ),
                "n_tokens": len(ids),
            }


def _map_rows(
    df: DataFrame, func: Callable[[Rows], Rows], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through ``func`` in small batches. Lists become NumPy arrays."""

    def map_partition(batches: Batches) -> Batches:
        slices = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(
            row for chunk in slices for row in chunk.to_pandas().to_dict("records")
        )
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
