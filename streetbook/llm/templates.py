"""Chat templates for rendering conversation turns as text and parsing them back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

_ESCAPE_PATTERN = re.compile(r"\\(\\?)")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, the role, ``separator``, the text and ``closing``.

    These markers, and the ``reserved`` strings of other templates and tokenizers, are escaped inside roles and texts:
    a backslash is inserted after their first character, and existing backslashes are doubled.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "a marker's first character must not occur inside a marker"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: str) -> str:
        """Reversibly escape the control strings and backslashes in ``text``."""
        return self._breakpoints.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        return (
            self.opening + self.escape(role) + self.separator,
            self.escape(text),
            self.closing,
        )

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each rendered turn."""
        for turn in rendered.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)

    @cached_property
    def _breakpoints(self) -> re.Pattern[str]:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *patterns]))
