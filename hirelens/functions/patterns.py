"""Regular-expression building blocks shared by the text rules (Java regex syntax)."""

from __future__ import annotations

#: A word character: any Unicode letter, any Unicode number, or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
#: A white-space character in the Unicode sense, including U+3000 and the
#: ASCII information separators 0x1C-0x1F.
SPACE_CHAR = r"[\p{IsWhite_Space}\x1c-\x1f]"

_META = set(r".^$*+?()[]{}|\/")


def literal(term: str) -> str:
    """Escape regex metacharacters so the term matches as plain text."""
    return "".join("\\" + ch if ch in _META else ch for ch in term)
