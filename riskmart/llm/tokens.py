"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import regex
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
TEXTS_AT_ONCE = 256
_MAX_WORDS_KEPT = 300_000
#: UTF-8 of visible characters up to U+00FF, which have one form only and lower-case one by one.
_PLAIN = re.compile(rb"(?:[!-~]|\xc2[\xa1-\xbf]|\xc3[\x80-\xbf])+").fullmatch
#: Byte-level vocabularies spell bytes that are no visible Latin-1 character as U+0100 and up, in order.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_SPELLED = {byte: 256 + i for i, byte in enumerate(_HIDDEN_BYTES)}


def tokenizer_path(name: str = WORD_BPE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _PieceIds(dict):
    """Ids of pieces that the tokenizer's pattern leaves whole, by the vocabulary's merges alone."""

    def __init__(self, model):
        super().__init__()
        self._ids_of = model.tokenize

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_SPELLED)
        ids = self[piece] = array("I", [t.id for t in self._ids_of(spelled)]).tobytes()
        return ids


class WordEncoder(dict):
    """Encodes texts word by word and remembers each word's ids.

    Gives the ids of encoding the whole text for byte-level tokenizers that lower-case, split
    words by a pattern that keeps runs of letters whole, and never join what white space parts.
    Maps a UTF-8 word to its ids as little-endian unsigned 32-bit integers. Emptied when it
    grows large.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        self._tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self._tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self._pieces_of = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self._pieces = _PieceIds(self._tokenizer.model)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text; none for a null text."""
        if len(self) > _MAX_WORDS_KEPT:
            self.clear()
            self._pieces.clear()
        return [b"".join(map(self.__getitem__, self._words(t or ""))) for t in texts]

    @staticmethod
    def _words(text: str) -> list[bytes]:
        raw = text.encode("utf-8", "replace")
        return (raw if b"<|" in raw else raw.lower()).split()  # special tokens are told by their case

    def __missing__(self, word: bytes) -> bytes:
        if _PLAIN(word) and b"<|" not in word:
            text = word.decode().lower()
            ids = self._pieces[text] if text.isalpha() else b"".join(map(self._pieces.__getitem__, self._pieces_of(text)))
        else:
            found = self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
            ids = array("I", found.ids).tobytes()
        self[word] = ids
        return ids


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a file, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)
