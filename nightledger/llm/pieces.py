"""SentencePiece encoding and decoding, using Aho-Corasick matching and a single Viterbi pass.

The automaton scans each text once. At each position its output links yield every piece that ends
there, and each match relaxes the best segmentation score up to that position.

This is sufficient for unigram models. BPE scores are merge priorities, so maximizing their sum
does not reproduce the segmentation the model was trained with. For BPE, every piece has the same
cost and may follow another only if applying the merges would produce that same pair. This leaves
exactly one valid path, whose ids match SentencePiece's output.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from nightledger.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    map_text_batches,
    spans,
    to_list_array,
    flatten_utf8,
)
from nightledger.llm.corpus import read_table
from nightledger.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, Vocabulary

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Subtracted from the lowest piece score to score an unknown character.
_UNKNOWN_PENALTY = 10.0
# Limits for the per-task word cache: maximum number of entries and maximum word length.
_MAX_CACHE_SIZE = 400_000
_SHORT_WORD_LENGTH = 32
_DECODE_BATCH_SIZE = 256
_TEXT_TYPE = pa.large_string()
_CONTINUATION_BYTE = 0b10
_PAIR_BITS = 20


class _PredecessorCache(dict):
    """Lazily computes and caches whether a piece may follow each possible predecessor."""

    __slots__ = ("_piece", "_may_follow")

    def __init__(self, piece: str, may_follow: Callable[[str, str], bool]):
        self._piece, self._may_follow = piece, may_follow

    def __missing__(self, left: str) -> bool:
        return self.setdefault(left, self._may_follow(left, self._piece))


# A lattice edge: (piece, length, score, predecessor cache).
Edge = tuple[str, int, float, _PredecessorCache]


class PieceEncoder:
    """Encodes texts as token ids with a unigram or BPE model. Instantiated once per task."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        spec = model.trainer_spec
        if spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if any(piece.type == piece.USER_DEFINED for piece in model.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self._normalize = SentencePieceProcessor(model_proto=model_bytes).normalize
        self._unknown_id = spec.unk_id
        self._byte_ids = [
            i for i, piece in enumerate(model.pieces) if piece.type == piece.BYTE
        ]
        normal = [
            (i, piece)
            for i, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        ]
        self._ids = {piece.piece.replace(SPACE_MARK, " "): i for i, piece in normal}
        self._scores = {text: model.pieces[i].score for text, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = frozenset(text for text in self._ids if len(text) == 1)
        is_bpe = spec.model_type == spec.BPE
        # The garbage collector can't traverse the automaton, so edges must not reference ``self``.
        self._may_follow = (
            partial(_is_valid_bpe_pair, self._scores) if is_bpe else lambda *_: True
        )
        self._automaton = ahocorasick.Automaton()
        for text, score in self._scores.items():
            self._automaton.add_word(text, self._edge(text, -1.0 if is_bpe else score))
        self._automaton.make_automaton()
        bigrams = {text[i : i + 2] for text in self._ids for i in range(len(text) - 1)}
        self._in_a_piece = np.zeros(2**_PAIR_BITS, bool)
        self._in_a_piece[_hash_char_bigrams("".join(bigrams))[::2]] = True
        self._known: dict[str, array] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as lists of token ids.

        Texts are split into *words* at character bigrams that do not occur in any piece. No piece
        can span such a boundary, so each distinct word only needs to be segmented once.
        """
        normalized = [
            self._normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        utf8_bytes, byte_offsets = flatten_utf8(pa.array(normalized, _TEXT_TYPE))
        char_starts = np.flatnonzero(utf8_bytes >> 6 != _CONTINUATION_BYTE)
        is_split = np.zeros(len(utf8_bytes) + 1, bool)
        is_split[char_starts[1:]] = ~self._in_a_piece[
            _hash_char_bigrams("".join(normalized))
        ]
        is_split[byte_offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(utf8_bytes)]
        words = pc.dictionary_encode(
            pa.Array.from_buffers(_TEXT_TYPE, len(splits) - 1, buffers)
        )

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._known.get(word) or self._encode_word(word) for word in distinct_words
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        offsets = lengths_to_offsets([len(seq) for seq in encoded])
        indices = words.indices.to_numpy()
        token_counts = np.diff(offsets)[indices]
        text_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(splits, byte_offsets)
        ]
        return self._as_lists(ids[spans(offsets[indices], token_counts)], text_offsets)

    def segment(self, text: str) -> list[str]:
        """Return the best segmentation of normalized text, with one piece per unknown character."""
        # Both lists have one entry per character, plus the start state at index -1.
        best_scores = [-math.inf] * len(text) + [0.0]
        last_pieces = [""] * (len(text) + 1)
        for pos, (piece, length, score, may_follow) in self._matches(text):
            path_score = best_scores[pos - length] + score
            if path_score > best_scores[pos] and may_follow[last_pieces[pos - length]]:
                best_scores[pos], last_pieces[pos] = path_score, piece
        pieces, pos = [], len(text) - 1
        while piece := last_pieces[pos]:
            pieces.append(piece)
            pos -= len(piece)
        return pieces[::-1]

    def _edge(self, piece: str, score: float) -> Edge:
        return piece, len(piece), score, _PredecessorCache(piece, self._may_follow)

    def _matches(self, text: str) -> Iterable[tuple[int, Edge]]:
        """Return all piece matches and unknown characters in a text, ordered by end position."""
        matches = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return matches
        unknown_matches = [
            (pos, self._edge(char, self._unknown_score))
            for pos, char in enumerate(text)
            if char not in self._alphabet
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])

    def _encode_word(self, word: str) -> array:
        ids = array("i")
        for piece in self.segment(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte]
                    for byte in piece.replace(" ", SPACE_MARK).encode()
                )
            else:
                ids.append(self._unknown_id)
        if len(word) <= _SHORT_WORD_LENGTH and len(self._known) < _MAX_CACHE_SIZE:
            self._known[word] = ids
        return ids

    def _as_lists(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Group ids by text, collapsing runs of unknown tokens in models without byte fallback."""
        repeats = (
            np.flatnonzero(
                (ids[1:] == self._unknown_id) & (ids[:-1] == self._unknown_id)
            )
            + 1
        )
        repeats = np.setdiff1d(repeats, offsets)
        return to_list_array(
            np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
        )


def _is_valid_bpe_pair(priorities: dict[str, float], left: str, right: str) -> bool:
    """Check whether applying BPE merges to ``left + right`` yields exactly these two pieces."""
    parts = list(left + right)
    while len(parts) > 1:
        scores = [priorities.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        pos = scores.index(max(scores))
        if scores[pos] == -math.inf:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts == ([left, right] if left else [right])


def _hash_char_bigrams(text: str) -> np.ndarray:
    """Hash each character bigram. At worst, a collision causes a missed split."""
    code_points = to_code_points(text)
    return (code_points[:-1] << _PAIR_BITS // 2 ^ code_points[1:]) & (2**_PAIR_BITS - 1)


class PieceDecoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)

        def decode_piece(piece) -> bytes:
            if piece.type == piece.BYTE:
                return bytes([int(piece.piece.strip("<>"), 16)])
            special_surfaces = {
                piece.CONTROL: "",
                piece.UNKNOWN: model.trainer_spec.unk_surface,
            }
            return special_surfaces.get(
                piece.type, piece.piece.replace(SPACE_MARK, " ")
            ).encode()

        self._surfaces = pa.array(map(decode_piece, model.pieces), pa.binary())
        self._prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        joined = pc.binary_join(to_list_array(surfaces, offsets), b"").to_pylist()
        texts = [
            text.removeprefix(self._prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(texts, pa.string())


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text without truncation or BOS/EOS tokens. Null or empty text yields no ids."""
    return map_text_batches(
        text, lambda: PieceEncoder(vocabulary.content.value), "array<int>"
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. Null lists, null ids and control tokens decode to empty strings.

    Invalid byte sequences become U+FFFD, and an out-of-vocabulary id raises an error. As in
    SentencePiece, U+2581 in the original text is decoded as a space.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(vocabulary.content.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield decoder(batch[start : start + _DECODE_BATCH_SIZE])

    return arrow_udf(apply, "string")(ids)


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` check for each row.

    Null text is treated as empty. Duplicate rows and rows with a null id each produce an output
    row. Other columns are ignored, and empty input returns an empty result. Ties between unigram
    segmentations are broken by choosing the longest final piece.
    """

    def make_kernel():
        encoder, decoder = (
            cls(vocabulary.content.value) for cls in (PieceEncoder, PieceDecoder)
        )

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(decoder(ids), texts)], ["ids", "same"]
            )

        return encode_and_verify

    result = map_text_batches(
        "text", make_kernel, "ids array<int>, same boolean"
    ).alias("result")
    return docs.select("doc_id", result).select(
        "doc_id",
        col("result.ids").alias("token_ids"),
        size("result.ids").cast("bigint").alias("n_tokens"),
        col("result.same").alias("round_trip"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model: str = SENTENCEPIECE_MODEL_FILE
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it round-trips."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.read(spark, model)
    )
