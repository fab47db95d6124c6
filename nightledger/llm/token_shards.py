"""Binary token shards in training order, for sequential and resumable reads.

Documents are ordered by ``doc_id`` and concatenated into one token stream, each followed by an
EOS token. The stream is split into fixed-length sequences, and a keyed permutation assigns each
sequence a *slot*, its position in the training order. A shard stores a range of slots at a fixed
stride, so a trainer can compute the file and byte offset to resume from any slot. The output
depends only on the documents and settings, never on partitioning or task retries.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from nightledger.filesystem import SharedPath
from nightledger.llm.batches import Batches, iter_sorted_groups, iter_text_slices
from nightledger.llm.corpus import (
    to_global_offsets,
    lean_step,
    read_table,
    get_shuffle_partitions,
    stored,
    valid_text,
)
from nightledger.llm.hashing import mix64
from nightledger.llm.vocabularies import TIKTOKEN_RANKS_FILE, Vocabulary
from nightledger.runtime import (
    create_scratch_dir,
    scratch_scope,
    register_module_by_value,
)
from nightledger.sources import file_tasks

register_module_by_value(file_tasks)

MANIFEST = "manifest.json"

_INDEX_SCHEMA = "slot bigint, sequence_no bigint, file_name string, byte_offset bigint, crc32 bigint"
_BLOCK_SCHEMA = "range int, offset bigint, n_tokens bigint, tokens binary"
_FRAGMENT_SCHEMA = "slot bigint, offset bigint, tokens binary"


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map indices to their positions in a keyed permutation of ``range(count)``.

    An eight-round Feistel network permutes a domain rounded up to the next power of four. Cycle
    walking reapplies it until each value is below ``count``, fewer than four times on average
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    half_bits = ((count - 1).bit_length() + 1) // 2
    mask = np.uint64(2**half_bits - 1)
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    positions = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right + subkey) & mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= count]
    return positions.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, saved as the manifest after all shards are written."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    end_id: int
    key: str
    tokenizer_digest: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.token_type).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard_id, position = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard_id:08d}.bin", position * self.stride


@dataclass(frozen=True)
class ShardWriter:
    """Writes documents as shards of little-endian token ids, 16 bits wide if they fit.

    ``end_id`` defaults to the first id after the vocabulary; it also pads the last sequence.
    Change ``key`` to reshuffle, e.g. for the next epoch. Shards are written in up to ``waves``
    batches, so shuffle files hold only one batch of the corpus at a time.
    """

    vocabulary: Vocabulary
    sequence_length: int = 2048
    sequences_per_shard: int = 2048
    key: str = "epoch-0"
    end_id: int | None = None
    waves: int = 3

    def write(self, docs: DataFrame, folder: str) -> DataFrame:
        """Write shards to a new or empty directory and return an index with one row per slot.

        Null or empty text produces only the EOS token, and long text spans multiple sequences.
        Null ids sort first, ties on id are broken by text, and duplicate rows are kept. Other
        columns are ignored. Empty input produces no shards.
        """
        spark = docs.sparkSession
        output_path = SharedPath(spark, folder)
        if output_path.names():
            raise FileExistsError(f"{output_path} is not empty")
        vocab_size = self.vocabulary.load().size
        end_id = vocab_size if self.end_id is None else self.end_id
        token_type = "<u2" if max(vocab_size - 1, end_id) < 2**16 else "<u4"
        with scratch_scope(spark):
            blocks = self._token_blocks(docs, end_id, token_type)
            layout = ShardLayout(
                n_tokens=blocks.agg(F.sum("n_tokens")).first()[0] or 0,
                sequence_length=self.sequence_length,
                sequences_per_shard=self.sequences_per_shard,
                token_type=token_type,
                end_id=end_id,
                key=self.key,
                tokenizer_digest=self.vocabulary.digest,
            )
            shards_per_batch = max(1, -(-layout.n_shards // self.waves))
            for start in range(0, max(1, layout.n_shards), shards_per_batch):
                _write_shard_batch(
                    blocks,
                    layout,
                    range(start, start + shards_per_batch),
                    str(output_path),
                )
        (output_path / MANIFEST).write_text(json.dumps(asdict(layout), indent=2))
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_path}/index")

    def _token_blocks(self, docs: DataFrame, end_id: int, token_type: str) -> DataFrame:
        """Tokenize documents into bounded-size blocks, each with its global token ``offset``."""
        texts = docs.select("doc_id", valid_text("text").alias("text"))
        tokenize = partial(_tokenize, self.vocabulary, end_id, token_type)
        blocks = (
            texts.repartitionByRange(get_shuffle_partitions(docs), "doc_id")
            .sortWithinPartitions("doc_id", "text")
            .select(spark_partition_id().alias("range"), "text")
            .mapInArrow(tokenize, _BLOCK_SCHEMA)
        )
        return to_global_offsets(stored(blocks, "token-blocks"), "n_tokens")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from completed shards in training order, starting at ``first_slot``.

    Does not require Spark.
    """
    fs, base_path = file_tasks.locate(folder)
    with fs.open_input_stream(f"{base_path}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.load(manifest))
    slot = first_slot
    while slot < layout.n_sequences:
        file_name, offset = layout.locate(slot)
        remaining_in_shard = layout.sequences_per_shard - offset // layout.stride
        with fs.open_input_file(f"{base_path}/{file_name}") as shard:
            shard.seek(offset)
            for _ in range(min(remaining_in_shard, layout.n_sequences - slot)):
                content = shard.read(layout.stride)
                yield np.frombuffer(content, layout.token_type, layout.sequence_length)
        slot += remaining_in_shard


def _tokenize(
    vocabulary: Vocabulary, end_id: int, token_type: str, batches: Batches
) -> Batches:
    for partition_id, partition_batches in iter_sorted_groups(batches, "range"):
        encode, offset = vocabulary.load().encode, 0
        for batch in partition_batches:
            for text_slice in iter_text_slices(batch["text"]):
                ids = []
                for text in batch["text"][text_slice].to_pylist():
                    ids += encode(text)
                    ids.append(end_id)
                tokens = np.array(ids, token_type).tobytes()
                columns = [
                    pa.array([partition_id], pa.int32()),
                    [offset],
                    [len(ids)],
                    [tokens],
                ]
                yield pa.record_batch(
                    columns, names=["range", "offset", "n_tokens", "tokens"]
                )
                offset += len(ids)


def _write_shard_batch(
    blocks: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> None:
    """Write a range of shards and append their entries to the index.

    Slots are uniformly distributed, so range partitioning needs no sampling. Each partition
    holds complete shards.
    """
    n_partitions = min(len(shards), get_shuffle_partitions(blocks))
    partition_id = expr(
        f"CAST((shard - {shards.start}) * {n_partitions} DIV {len(shards)} AS INT)"
    )
    index = (
        blocks.mapInArrow(partial(_split_blocks, layout, shards), _FRAGMENT_SCHEMA)
        .withColumn("shard", expr(f"slot DIV {layout.sequences_per_shard}"))
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(partial(_write_shards, layout, folder), _INDEX_SCHEMA)
    )
    with lean_step(blocks.sparkSession):
        index.write.mode("append").parquet(f"{folder}/index")


def _split_blocks(layout: ShardLayout, shards: range, batches: Batches) -> Batches:
    """Split blocks at sequence boundaries and yield the fragments that belong to ``shards``."""
    seq_len = layout.sequence_length
    bytes_per_token = np.dtype(layout.token_type).itemsize
    for batch in batches:
        for block in batch.to_pylist():
            start = block["offset"]
            end = block["offset"] + block["n_tokens"]
            sequence_ids = np.arange(start // seq_len, (end - 1) // seq_len + 1)
            offsets = np.append(np.maximum(sequence_ids * seq_len, start), end)
            byte_offsets = ((offsets - start) * bytes_per_token).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(block["tokens"])]
            tokens = pa.Array.from_buffers(pa.binary(), len(sequence_ids), buffers)
            slots = permute(sequence_ids, layout.n_sequences, layout.key)
            shard_ids = slots // layout.sequences_per_shard
            fragments = pa.record_batch(
                {"slot": slots, "offset": offsets[:-1], "tokens": tokens}
            )
            yield fragments.filter(
                pa.array((shard_ids >= shards.start) & (shard_ids < shards.stop))
            )


def _write_shards(layout: ShardLayout, folder: str, batches: Batches) -> Batches:
    """Write each shard to a temporary file, rename it when complete, and yield its index rows.

    Retries are idempotent because every attempt writes the same bytes.
    """
    fs, base_path = file_tasks.locate(folder)
    padding = np.full(
        layout.sequence_length, layout.end_id, layout.token_type
    ).tobytes()
    for _, shard_batches in iter_sorted_groups(batches, "shard"):
        fs.create_dir(base_path)
        temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(temp_path) as file:
            for slot, slot_batches in iter_sorted_groups(shard_batches, "slot"):
                fragments = [
                    fragment for batch in slot_batches for fragment in batch.to_pylist()
                ]
                content = b"".join(fragment["tokens"] for fragment in fragments)
                content += padding[len(content) :]
                file.write(content)
                file_name, byte_offset = layout.locate(slot)
                index_rows.append(
                    {
                        "slot": slot,
                        "sequence_no": fragments[0]["offset"] // layout.sequence_length,
                        "file_name": file_name,
                        "byte_offset": byte_offset,
                        "crc32": zlib.crc32(content),
                    }
                )
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield pa.RecordBatch.from_pylist(index_rows)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TIKTOKEN_RANKS_FILE,
) -> DataFrame:
    """Write all documents as token shards, by default to scratch space, and return the index."""
    writer = ShardWriter(Vocabulary.read(spark, tokenizer))
    folder = output_dir or create_scratch_dir(spark, "token-shards")
    return writer.write(read_table(spark, data_dir, "documents"), folder)
