"""Splitting text into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import re

import regex

#: The split pattern published with the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_exact = regex.compile(PATTERN).findall
#: The same split in the standard library's faster engine. Its character classes agree with the
#: pattern's on ASCII without the separators 1C-1F and on the Latin letters C0-24F.
_latin = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""").findall
_beyond_latin = re.compile("[^\x00-\x1b\x20-\x7fÀ-ɏ]").search


def split_pieces(text: str) -> list[str]:
    """The pieces of ``text`` in order; joined, they give the text back."""
    return _exact(text) if _beyond_latin(text) else _latin(text)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
