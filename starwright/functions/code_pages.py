"""Decode the single-byte code pages used by spreadsheet exports, such as ``cp1256`` for Arabic."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"

_LATIN_1_CHARS = "".join(map(chr, range(256)))
_REPLACEMENT_CHAR = "\ufffd"


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode the bytes of ``raw`` as UTF-8 or as a single-byte extension of ASCII.

    Spark supports few charsets, so bytes are decoded as Latin-1, which preserves their values, then translated.
    Bytes undefined in the code page keep their Latin-1 code point. Any other encoding raises ``ValueError``.
    """
    if codecs.lookup(encoding).name == UTF_8:
        return raw
    decoder_cls = codecs.getincrementaldecoder(encoding)
    decoded_chars = [
        decoder_cls("replace").decode(bytes([byte])) for byte in range(256)
    ]
    if (
        set(map(len, decoded_chars)) != {1}
        or "".join(decoded_chars[:128]) != _LATIN_1_CHARS[:128]
    ):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    char_map = {
        src: dst
        for src, dst in zip(_LATIN_1_CHARS, decoded_chars)
        if dst not in (src, _REPLACEMENT_CHAR)
    }
    latin_1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    return F.translate(latin_1_text, "".join(char_map), "".join(char_map.values()))
