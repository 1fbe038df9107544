"""Place-name matching for location redaction.

A place is a listed name, in any case, that touches no letter, digit or
underscore.  Where several would overlap, the leftmost wins, then the longest.
:class:`PlaceNames` finds them with one automaton, whose cost per character
doesn't depend on the number of names; :func:`place_pattern` turns a few names into a
regular expression for use inside column expressions.
"""

from __future__ import annotations

import re
from functools import cached_property

import ahocorasick

from postmask.functions.patterns import NO_WORD_AFTER, NO_WORD_BEFORE

_PLAIN = re.compile(r"[\w ]")


def _fold(ch: str) -> str:
    low = ch.lower()
    return low if len(low) == 1 else ch


def fold_name(name: str) -> str:
    """The case-folded key under which case variants of a name count once."""
    return "".join(_fold(c) for c in name)


def _escape(ch: str) -> str:
    if _PLAIN.match(ch) and ch != "_":
        return ch
    if ch == "_":
        return ch
    code = ord(ch)
    return "\\x{%X}" % code


def _trie(names):
    root: dict = {}
    for name in names:
        node = root
        for ch in name:
            node = node.setdefault(ch, {})
        node[""] = {}
    return root


def _emit(node: dict) -> str:
    branches = [_escape(ch) + _emit(child) for ch, child in sorted(node.items()) if ch != ""]
    terminal = "" in node
    if not branches:
        return ""
    body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
    if terminal:
        if len(branches) == 1 and not body.startswith("(?:"):
            body = "(?:" + body + ")"
        return body + "?"
    return body


def place_pattern(names) -> str | None:
    """A case-insensitive pattern matching any of ``names`` as a whole word.

    It is shaped as a prefix tree, so a text position costs at most the length of
    the longest name.  Greedy optional branches put longer names before their prefixes.
    ``names`` should already be trimmed and distinct under :func:`fold_name`;
    empty names are ignored.  Returns None when no name is left.
    """
    keys = sorted({fold_name(n) for n in names if n})
    if not keys:
        return None
    body = _emit(_trie(keys))
    return "(?iu)" + NO_WORD_BEFORE + "(?:" + body + ")" + NO_WORD_AFTER


class _Folds(dict):
    """Each character in the form that its case variants share."""

    def __missing__(self, code: int) -> str:
        ch = chr(code)
        upper = ch.upper()
        low = (upper if len(upper) == 1 else ch).lower()
        self[code] = out = "i" if ch == "\u0130" else low if len(low) == 1 else ch
        return out


_FOLDS = _Folds()


def fold_case(text: str) -> str:
    """``text`` with case differences removed, character by character."""
    return text.lower() if text.isascii() else text.translate(_FOLDS)


def _is_word(ch: str) -> bool:
    return ch.isalpha() or ch.isdecimal() or ch == "_"


class PlaceNames:
    """Finds the places of a gazetteer in texts.

    Only the names travel to other machines; each builds its automaton at first use.
    """

    def __init__(self, names):
        self.names = sorted({fold_case(n) for n in names if n})

    def __getstate__(self):
        return {"names": self.names}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for name in self.names:
            out.add_word(name, len(name))
        out.make_automaton()
        return out

    def find(self, text: str) -> list[tuple[int, int]]:
        """The places in ``text`` as ``(start, end)`` in code points, in order."""
        if not self.names:
            return []
        n, found = len(text), []
        for last, length in self.automaton.iter(fold_case(text)):
            start, end = last - length + 1, last + 1
            if not (end < n and _is_word(text[end]) or start and _is_word(text[start - 1])):
                found.append((start, -end))
        found.sort()
        out, taken = [], 0
        for start, end in found:
            if start >= taken:
                taken = -end
                out.append((start, taken))
        return out

    def replace(self, text: str, placeholder: str) -> str:
        """``text`` with every place replaced."""
        spans = self.find(text)
        if not spans:
            return text
        ends = [0, *[b for _, b in spans]]
        starts = [*[a for a, _ in spans], len(text)]
        return placeholder.join([text[a:b] for a, b in zip(ends, starts, strict=True)])
