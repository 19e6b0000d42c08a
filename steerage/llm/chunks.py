"""Cut a text into pieces that a byte-level tokenizer encodes on their own.

The split patterns of these vocabularies never put white space behind other
characters in one token, so a text may be cut in front of every space and
around every line break. Most pieces are words that come again and again, so
their ids are remembered instead of being worked out each time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: White space runs that one token may span; texts with such runs stay whole.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
#: Signs that never join the word in front of them.
PUNCTUATION = tuple(".,!?;:")


def cut(text: str) -> list[str]:
    """The pieces of a text without NUL characters."""
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def _plain(piece: str) -> bool:
    """Whether a piece can't be part of a longer run of white space."""
    return piece == "\n" or len(piece.split()) == 1 and not piece[-1].isspace() and (piece[0] == " " or not piece[0].isspace())


class Memo(dict):
    """Encodes texts piece by piece and remembers the ids of pieces it has met.

    ``split`` finds the pre-tokens of a piece and ``encode_one`` turns one
    pre-token into the bytes of its ids. At most ``limit`` plain pieces of up to
    64 characters are kept; a full memory starts anew, which changes speed only."""

    def __init__(self, split: Callable[[str], list[str]], encode_one: Callable[[str], bytes], limit: int = 1_500_000):
        super().__init__()
        self.split, self.encode_one, self.limit = split, encode_one, limit
        #: Whether the text at hand has a piece that may belong to longer white space.
        self.unsure = False

    def __missing__(self, piece: str) -> bytes:
        """The ids of a piece met for the first time, or never kept."""
        # Most pieces are a word, or a word and a point or comma.
        word = piece[1:] if piece[:1] == " " else piece
        if word.isalpha():
            ids, plain = self.encode_one(piece), True
        elif word[-1:] in PUNCTUATION and word[:-1].isalpha():
            ids, plain = self[piece[:-1]] + self[piece[-1]], True
        else:
            plain = _plain(piece)
            ids = b"".join([self.get(token) or self.encode_one(token) for token in self.split(piece)])
        if not plain:
            self.unsure = True
        elif len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if "\0" in text:
            return self[text]
        self.unsure = False
        ids = b"".join(map(self.__getitem__, cut(text)))
        return self[text] if self.unsure and _LONG_SPACE.search(text) else ids
