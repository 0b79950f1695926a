"""Words of a text as UTF-8 bytes: runs of ASCII letters, digits and anything beyond ASCII, in lower case (A-Z).

One 256-byte table lower-cases letters and blanks every separator, so
`bytes.split` gives the words.  A very long text comes in pieces, so what is
held at once doesn't grow with it.
"""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 20


WORD_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def words_in_pieces(text: str | None, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words in order, in lists that each hold about `size` bytes of text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + size)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop
