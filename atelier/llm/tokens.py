"""Token ids of whole texts for byte-level BPE vocabularies.

The ids are those of the ``tokenizers`` library for the same vocabulary file,
which adds no tokens around a text but gives an added token that the text
spells out, such as an end-of-text mark, its own id. A text is encoded in one
call, as a call for each word costs more than the encoding. Only texts with very
long white space are cut, before each space that a word follows; byte-level BPE
never merges across such a place.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# Splits text before byte-pair merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?= \S)")
# The fast encoder's pattern search runs out of stack on far longer white space.
_LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others, in order, from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts to little-endian 32-bit ids as bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        code = _byte_of_character()
        ranks = {bytes(code[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._path = path
        self._added = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self._marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if special else None

    @cached_property
    def _plain(self) -> Tokenizer:
        """The library's own tokenizer, loaded for the first text that needs it, as it takes much memory."""
        plain = Tokenizer.from_file(self._path)
        plain.encode_special_tokens = True
        return plain

    def _fast(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def _slow(self, text: str) -> bytes:
        return np.array(self._plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str | None) -> bytes:
        """The ids of a text, where added tokens have their own."""
        if not text or not self._marks:
            return self.ordinary_ids(text)
        # every second part is an added token
        parts = self._marks.split(text)
        return b"".join(self._added[part] if i % 2 else self.ordinary_ids(part) for i, part in enumerate(parts))

    def ordinary_ids(self, text: str | None) -> bytes:
        """The ids of a text, where added tokens are spelled out like any other text."""
        if not text:
            return b""
        if not _LONG_SPACE.search(text):
            return self._fast(text)
        return b"".join(self._slow(part) if _LONG_SPACE.search(part) else self._fast(part) for part in _CUT.split(text))


@cache
def encoder(path: str | None = None) -> Encoder:
    """The encoder of a vocabulary file, by default the one in the folder TOKENIZER_DIR; one per process."""
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
