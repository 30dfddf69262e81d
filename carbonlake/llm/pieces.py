"""Cutting texts where byte-level BPE can never merge, with a result per cut.

The split pattern of byte-level BPE starts a new match at every space that
follows a non-space character. The text between two such places always gets
the same tokens, so a task tokenizes each distinct piece once and looks it up
afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

# How a text is cut into the strings that are merged one by one.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

MAX_CACHED = 600_000      # pieces kept by one Python worker
LONG_PIECE = 64           # longer pieces are tokenized but not kept
CHUNK_CHARS = 1 << 20     # texts are looked up in chunks of about this size

_SPACE_AFTER_SPACE = re.compile(r"\s ")


def cut(text: str) -> list[str]:
    """The pieces of ``text``. All but the first had a space before them,
    which is left out; joining the list with spaces gives the text."""
    parts = text.split(" ")
    if not _SPACE_AFTER_SPACE.search(text) and parts[0]:
        return parts
    out = [parts[0]]
    for part in parts[1:]:
        if out[-1] and not out[-1][-1].isspace():
            out.append(part)
        else:
            out[-1] += " " + part
    return out


class PieceCache:
    """Values of pieces, computed in bulk for those not seen before.

    ``compute`` maps a list of strings to their values. The first piece of a
    text has no space before it and is kept apart from the others. At most
    about ``most`` pieces are kept.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int = MAX_CACHED):
        self.compute, self.most = compute, most
        self.kept: dict[str, object] = {}
        self.kept_first: dict[str, object] = {}
        self._often: set[str] = set()
        self._passing: list[tuple[dict, str]] = []

    def clear(self) -> None:
        for held in (self.kept, self.kept_first, self._often):
            held.clear()

    def _known(self, wanted: set[str], kept: dict, before: str) -> dict:
        missing = wanted.difference(kept)
        if len(kept) + len(missing) > self.most:
            # Keep what came more than once since the last time, as far as it fits.
            often = self._often & kept.keys() | wanted - missing
            frequent = {p: kept[p] for p in often} if 2 * len(often) < self.most else {}
            kept.clear()
            kept.update(frequent)
            self._often.clear()
            missing = wanted.difference(kept)
        self._often |= wanted - missing
        if not missing:
            return kept
        found = dict(zip(missing, self.compute([before + p for p in missing])))
        kept.update(found)
        self._passing += [(kept, p) for p in missing if len(p) > LONG_PIECE]
        return kept

    def values(self, texts: Iterable[str | None]) -> Iterator[list]:
        """For each text (null: empty), the values of its pieces in order."""
        for chunk in _chunks(texts):
            lists = [cut(t) for t in chunk]
            first = self._known({p[0] for p in lists}, self.kept_first, "")
            rest = self._known({x for p in lists for x in p[1:]}, self.kept, " ")
            for p in lists:
                found = list(map(rest.__getitem__, p[1:]))
                found.insert(0, first[p[0]])
                yield found
            while self._passing:
                kept, piece = self._passing.pop()
                kept.pop(piece, None)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for t in texts:
        chunk.append(t or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
