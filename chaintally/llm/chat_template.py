"""A chat template that round-trips arbitrary text losslessly."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import product

Turn = tuple[str, str]

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, role, `separator`, text, `closing`. Loss applies only to `loss_role` text.

    These markers and the `reserved` strings are control strings. Within a role or text, a control
    string is escaped with a backslash after its first character, and a literal backslash is doubled.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")
    loss_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for first, second in product(self._controls, repeat=2):
            if second in first[1:] or any(
                second.startswith(first[start:]) for start in range(1, len(first))
            ):
                raise ValueError(
                    f"the control strings {first!r} and {second!r} can overlap"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @cached_property
    def _control_pattern(self) -> re.Pattern[str]:
        return re.compile("|".join(map(re.escape, ("\\", *self._controls))))

    def escape(self, text: str) -> str:
        """Break up every control string."""
        return self._control_pattern.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Reverse `escape`. Also works on a concatenation of escaped strings."""
        return _ESCAPED.sub(r"\1", text)

    def render(self, turn: Turn) -> list[tuple[str, bool]]:
        """Return a turn's header, text and closing marker, each flagged True if it contributes to the loss."""
        role, text = turn
        header = self.opening + self.escape(role) + self.separator
        return [
            (header, False),
            (self.escape(text), role == self.loss_role),
            (self.closing, False),
        ]

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into (role, text) turns."""
        parts = (
            turn.removeprefix(self.opening).partition(self.separator)
            for turn in formatted.split(self.closing)
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, separator, text in parts
            if separator
        ]
