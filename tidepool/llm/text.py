"""Words of a text, on its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Lower-cases A-Z; every ASCII byte that is no letter or digit becomes a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts as UTF-8 bytes, one at a time; a null text is empty."""
    return (t.as_py() or b"" for t in texts.cast(pa.binary()))


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def plain_text(text: bytes) -> bytes:
    """The text with A-Z lower-cased and ASCII punctuation turned into spaces."""
    return text.translate(_WORD_BYTES)
