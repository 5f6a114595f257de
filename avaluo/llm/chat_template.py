"""A grammar-based chat template that renders, parses and escapes turns so that they round-trip.

    conversation := turn*
    turn         := OPEN[role] text CLOSE[role]  |  ROLE name TEXT text END

Control strings never occur inside a name or text. Escaping inserts a backslash after the first
character of a control string, even if backslashes are already there, so it is always reversible.
"""

import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# The opening and closing control strings for each role, and the fallback for any other role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")


class Turn(NamedTuple):
    """A parsed turn; ``start:end`` is the span of its escaped text in the formatted string."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """A chat grammar defined by its control strings, which must be distinct and prefix-free."""

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        fallback_markers: tuple[str, str, str] = FALLBACK_ROLE_MARKERS,
    ):
        controls = [*itertools.chain.from_iterable(markers.values()), *fallback_markers]
        is_ambiguous = any(
            a.startswith(b) for a, b in itertools.permutations(controls, 2)
        )
        if is_ambiguous or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings must be prefix-free, of two or more characters, and no backslash"
            )
        self.markers = dict(markers)
        self.other_role = tuple(fallback_markers)
        self._roles = {tuple(pair): role for role, pair in markers.items()}
        self._control = re.compile("|".join(map(re.escape, controls)))
        parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._escapable = re.compile("|".join(rf"{a}(?=\\*+{b})" for a, b in parts))
        self._escaped = re.compile("|".join(rf"{a}\\(?=\\*+{b})" for a, b in parts))

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return self._escapable.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``, restoring the original text."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def _render(self, role: str, text: str, escaped: bool) -> str:
        maybe_escape = self.escape if escaped else str
        if role in self.markers:
            return maybe_escape(text).join(self.markers[role])
        opening, separator, closing = self.other_role
        return f"{opening}{maybe_escape(role)}{separator}{maybe_escape(text)}{closing}"

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Yield turns from left to right, stopping at the first syntax error."""
        pending, position = [], 0
        for control in self._control.finditer(formatted):
            pending.append(control)
            markers = tuple(match[0] for match in pending)
            if pending[0].start() != position or len(markers) > len(self.other_role):
                return
            if markers == self.other_role:
                role = self.unescape(formatted[pending[0].end() : pending[1].start()])
            elif (role := self._roles.get(markers)) is None:
                continue
            start, end = pending[-2].end(), control.start()
            yield Turn(role, self.unescape(formatted[start:end]), start, end)
            pending, position = [], control.end()

    def format(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn]]:
        """Format (role, text) turns so they round-trip, returning the text and the parsed turns.

        Turns are first rendered unescaped. The first turn that fails to round-trip is escaped,
        repeating until all match, so only conflicting turns are ever changed.
        """
        rendered = [self._render(*turn, escaped=False) for turn in turns]
        while True:
            formatted = "".join(rendered)
            parsed = list(self.parse(formatted))
            pairs = enumerate(
                itertools.zip_longest(turns, (turn[:2] for turn in parsed))
            )
            mismatch_index = next(
                (i for i, (expected, actual) in pairs if expected != actual), None
            )
            if mismatch_index is None:
                return formatted, parsed
            escaped_turn = self._render(*turns[mismatch_index], escaped=True)
            if escaped_turn == rendered[mismatch_index]:
                raise ValueError(
                    "the template's control strings overlap, so escaping fails"
                )
            rendered[mismatch_index] = escaped_turn
