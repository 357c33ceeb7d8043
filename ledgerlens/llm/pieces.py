"""Split words in Latin letters into the pieces that a word-end BPE tokenizer encodes on their own.

Different words share many pieces (``Word,`` and ``word``), so remembering
pieces saves most of the work on words that were not seen before.
"""

from __future__ import annotations

import re

PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Begins the tokenizer's special strings, which are not split.
SPECIAL = "<|"


def plain_pieces(word: str) -> list[str] | None:
    """The lower-case letter runs, digits and sign runs of a word; None if it needs the library's own rules."""
    if SPECIAL in word or not PLAIN_WORD.fullmatch(word):
        return None
    return PIECE.findall(word.lower())
