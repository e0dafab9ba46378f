"""A chat template with an unambiguous grammar, so rendered text can be parsed back losslessly.

::

    conversation = turn*
    turn         = opener role separator text closer line_end
    role, text   = (escape any-character | a character at which no marker starts)*
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix
from typing import NamedTuple

ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}


class ParsedTurn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the code point offsets of its rendered text."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders and parses turns. The default format is ``### User: Hello</turn>`` plus a newline."""

    def __init__(
        self,
        opener: str = "### ",
        separator: str = ": ",
        closer: str = "</turn>",
        line_end: str = "\n",
        escape: str = "\\",
        labels: Mapping[str, str] = ROLE_LABELS,
    ):
        markers = (opener, separator, closer)
        if len(escape) != 1 or not all(
            marker and escape not in marker for marker in markers
        ):
            raise ValueError(
                "markers must be non-empty and free of the one escape character"
            )
        self._opener = opener
        self._separator = separator
        self._ending = closer + line_end
        self._escape, self._markers = escape, markers
        self._labels = dict(labels)
        self._roles = {label: role for role, label in labels.items()}
        self._role_pattern = _compile_field_pattern(escape, markers)
        self._text_pattern = _compile_field_pattern(escape, (opener, closer))
        self._escaped_character = re.compile(f"{re.escape(escape)}(.)", re.DOTALL)
        if any(
            self._read_role(label + separator, 0)[0] != role
            for role, label in labels.items()
        ):
            raise ValueError("labels must differ from each other and hold no marker")

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, list[ParsedTurn]]:
        """Render (role, text) pairs, check the round trip, and return the text and parsed turns."""
        turns = list(turns)
        rendered = "".join(self._render_turn(role, text) for role, text in turns)
        parsed_turns = list(self.parse(rendered))
        if [(turn.role, turn.text) for turn in parsed_turns] != turns:
            raise ValueError("the template doesn't give these turns back")
        return rendered, parsed_turns

    def parse(self, rendered: str) -> Iterator[ParsedTurn]:
        """Parse turns from left to right, raising ``ValueError`` on malformed input."""
        pos = 0
        while pos < len(rendered):
            role, pos = self._read_role(
                rendered, _consume_marker(rendered, pos, self._opener)
            )
            start = _consume_marker(rendered, pos, self._separator)
            text, end = self._read_text(rendered, start)
            pos = _consume_marker(rendered, end, self._ending)
            yield ParsedTurn(role, text, start, end)

    def unescape(self, escaped: str) -> str:
        return self._escaped_character.sub(r"\1", escaped)

    def _render_turn(self, role: str, text: str) -> str:
        escaped_text = self._settle(text, text, self._ending, self._read_text)
        suffix = self._separator + escaped_text + self._ending
        label = self._settle(
            role, self._labels.get(role, role), suffix, self._read_role
        )
        return self._opener + label + suffix

    def _settle(self, source: str, encoded: str, suffix: str, parse_field) -> str:
        """Escape the token at the first parse mismatch, repeating until the field round-trips.

        Once the escape character itself is escaped, only an unescaped marker can cause a mismatch,
        so each further iteration finds a new conflict.
        """
        conflicts = [self._escape]
        while (parsed := parse_field(encoded + suffix, 0)[0]) != source:
            mismatch_pos = len(commonprefix([source, parsed]))
            markers = (
                marker
                for marker in self._markers
                if source.startswith(marker, mismatch_pos)
            )
            conflicts.append(next(markers, source[mismatch_pos]))
            conflict_lookahead = f"(?={'|'.join(map(re.escape, conflicts))})"
            encoded = re.sub(conflict_lookahead, lambda _: self._escape, source)
        return encoded

    def _read_role(self, rendered: str, pos: int) -> tuple[str, int]:
        match = self._role_pattern.match(rendered, pos)
        return self._roles.get(match[0], self.unescape(match[0])), match.end()

    def _read_text(self, rendered: str, pos: int) -> tuple[str, int]:
        match = self._text_pattern.match(rendered, pos)
        return self.unescape(match[0]), match.end()


def _compile_field_pattern(escape: str, markers: tuple[str, ...]) -> re.Pattern:
    """Compile a regex that matches up to the first unescaped marker without backtracking."""
    special_chars = re.escape(escape + "".join(marker[0] for marker in markers))
    marker_pattern = "|".join(map(re.escape, markers))
    return re.compile(
        f"(?:[^{special_chars}]++|{re.escape(escape)}.|(?!{marker_pattern}).)*+",
        re.DOTALL,
    )


def _consume_marker(rendered: str, pos: int, marker: str) -> int:
    if not rendered.startswith(marker, pos):
        raise ValueError(f"expected {marker!r} at character {pos}")
    return pos + len(marker)
