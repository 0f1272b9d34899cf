"""Tokenizers read from a folder of public vocabularies, which defaults to the one named by TOKENIZER_DIR."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The rank form fails on longer runs of white space; texts with one go through the JSON form.
LONG_BLANK = 50_000
_LONG_BLANK = re.compile(r"\s{%d}" % LONG_BLANK)


def _file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """The byte-level BPE vocabulary ``byte_bpe_50k``.

    Its rank form encodes several times faster than its JSON form and gives the
    same ids. ``special`` says whether the end-of-text mark inside a text is its
    special token or plain text.
    """

    def __init__(self, folder: str | None, special: bool):
        import tiktoken

        with open(_file(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = sorted(ranks, key=ranks.get)
        marks = {END_OF_TEXT: len(ranks)}
        self._ranks = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)
        self._folder, self._special = folder, special

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_BLANK and _LONG_BLANK.search(text):
            return _json_form(self._folder, self._special).encode(text, add_special_tokens=False).ids
        return self._ranks.encode(text, allowed_special="all") if self._special else self._ranks.encode_ordinary(text)


@lru_cache
def _json_form(folder: str | None, special: bool):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_file(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not special
    return tokenizer


@lru_cache
def byte_bpe(folder: str | None = None, special: bool = True) -> ByteBpe:
    return ByteBpe(folder, special)


@lru_cache
def piece_bpe(folder: str | None = None):
    """The sentence-piece vocabulary ``piece_bpe_32k`` and the bytes of its pieces, in order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=_file(folder, "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
