"""Walking through the words of one text in blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Text bytes whose words are held as Python objects at once.
BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes, overlap: int, block: int = BLOCK_BYTES) -> Iterator[tuple[list[bytes], bool]]:
    """The words between ASCII white space, in blocks, and whether a block is the last one.

    Each block repeats the last ``overlap`` words seen so far, so every run of
    ``overlap + 1`` words is in exactly one block. A text without words gives one
    empty block.
    """
    carried: list[bytes] = []
    at = 0
    while True:
        space = _SPACE.search(text, at + block)
        to = space.start() if space else len(text)
        words = carried + text[at:to].split()
        yield words, space is None
        if space is None:
            return
        carried, at = words[-overlap:], to
