"""Byte-level BPE token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

#: How byte-level BPE splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space; the information separators, which Python counts too, are not part of it.
_WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
#: No token crosses from a word into the white space after it, so these pieces can be encoded alone.
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
CACHED = 400_000


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file in the JSON format of ``tokenizers``.

    The file writes printable bytes as themselves and the others, in order, as
    the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model = json.loads(tokenizer_json)
    special = {token["content"] for token in model.get("added_tokens", [])}
    return {bytes(map(byte_of.get, t)): i for t, i in model["model"]["vocab"].items() if t not in special}


#: White space before a space or a line feed, where a text must be split by the pattern.
_UNEVEN = re.compile(f"[{_WHITE}][ \n]")


class Encoder(dict):
    """Little-endian 32-bit ids of texts; the ids of recent words are kept.

    Strings of special tokens are encoded as ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        core = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.encode, self.encode_word = core.encode_ordinary, core.encode_single_piece

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        # A space and letters are one word of the split pattern.
        word = piece[:1] == " " and piece[1:].isalpha()
        ids = self.encode_word(piece.encode()) if word else self.encode(piece)
        ids = self[piece] = array("I", ids).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        if _UNEVEN.search(text):
            pieces = _PIECES.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0") if "\0" not in text else _PIECES.findall(text)
        return b"".join(map(self.__getitem__, pieces))
