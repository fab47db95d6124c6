"""Chat template that delimits turns and escapes content to prevent special-token injection."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from nightledger.llm.vocabularies import Codec

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Format turns as ``start``, role, ``body``, text, ``end``; each marker is one token.

    Within roles and text, backslashes are doubled, and markers and ``reserved`` strings are
    escaped with a backslash after their first character (``<\/s>``). :meth:`unescape` reverses
    this. The loss mask includes the text of ``trained_roles`` and, if ``train_end`` is set,
    their end markers.
    """

    start: str = "<s>"
    body: str = "[TEXT]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_end: bool = False

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The markers in token ID order. Their IDs start after the base vocabulary."""
        return self.start, self.body, self.end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for token in (*self.markers, *self.reserved):
            while token in text:
                text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def encode_turn(
        self, role: str, text: str, codec: Codec
    ) -> tuple[list[int], list[bool]]:
        """Return the token IDs and loss mask for one turn."""
        start_id, body_id, end_id = range(codec.size, codec.size + len(self.markers))
        header_ids = [start_id, *codec.encode(self.escape(role)), body_id]
        content_ids = codec.encode(self.escape(text))
        is_trained = role in self.trained_roles
        loss_mask = (
            [False] * len(header_ids)
            + [is_trained] * len(content_ids)
            + [is_trained and self.train_end]
        )
        return [*header_ids, *content_ids, end_id], loss_mask

    def render(self, ids: Sequence[int], codec: Codec) -> str:
        """Decode token IDs to formatted text, including markers."""
        ids, parts, start = np.asarray(ids), [], 0
        for index in np.flatnonzero(ids >= codec.size):
            parts += (
                codec.decode(ids[start:index].tolist()),
                self.markers[ids[index] - codec.size],
            )
            start = index + 1
        return "".join([*parts, codec.decode(ids[start:].tolist())])

    def parse(self, formatted: str) -> Iterable[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in a formatted conversation."""
        turn_pattern = "(.*?)".join(map(re.escape, self.markers))
        for role, text in re.findall(turn_pattern, formatted, re.DOTALL):
            yield self.unescape(role), self.unescape(text)
