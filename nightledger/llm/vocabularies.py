"""Tokenizer files, read once on the driver and broadcast to executors."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TIKTOKEN_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Tokenizer library for each file extension.
_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers", ".tiktoken": "tiktoken"}
# Pre-tokenization regex, applied before the BPE merges of a tiktoken rank file.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Codec(NamedTuple):
    """A loaded tokenizer with ids below ``size``. Adds no special tokens, truncation or padding."""

    encode: Callable[[str], Sequence[int]]
    decode: Callable[[list[int]], str]
    size: int


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A tokenizer file whose contents are broadcast, so executors don't need a local copy.

    ``digest`` is a hash of the file contents and the tokenizer library's name and version.
    """

    library: str
    content: Broadcast
    digest: str

    @classmethod
    def read(
        cls, spark: SparkSession, file: str, folder: str | None = None
    ) -> Vocabulary:
        """Read a tokenizer file, resolving relative paths against ``folder`` or ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / file
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} must end in one of {', '.join(_LIBRARIES)}")
        library = _LIBRARIES[path.suffix]
        content = path.read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        return cls(library, spark.sparkContext.broadcast(content), digest)

    def load(self) -> Codec:
        """Load the tokenizer, cached per process. Only the required library is imported."""
        return _load_codec(self.library, self.content.value)


@lru_cache(maxsize=2)
def _load_codec(library: str, content: bytes) -> Codec:
    loaders = {
        "sentencepiece": _load_sentencepiece,
        "tokenizers": _load_huggingface,
        "tiktoken": _load_tiktoken,
    }
    return loaders[library](content)


def _load_sentencepiece(content: bytes) -> Codec:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return Codec(processor.encode, processor.decode_ids, processor.get_piece_size())


def _load_huggingface(content: bytes) -> Codec:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Codec(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda ids: tokenizer.decode(ids, skip_special_tokens=False),
        tokenizer.get_vocab_size(),
    )


def _load_tiktoken(content: bytes) -> Codec:
    from tiktoken import Encoding

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(encoding.encode_ordinary, encoding.decode, encoding.n_vocab)
