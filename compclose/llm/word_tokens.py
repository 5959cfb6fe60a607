"""Token ids word by word, equal to what the tokenizers library gives for whole texts.

The word-level BPE vocabularies served here split at white space before any
merge, so a text's ids are its words' ids in a row.  Words are runs of bytes
other than ASCII white space.  Plain Latin words skip the library's normaliser
and splitting expression and go straight to its BPE model; every other word
takes the library's full path.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Words a Python worker remembers before it starts afresh (about 150 MB).
REMEMBERED_WORDS = 600_000

_PLAIN = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,]?)").fullmatch


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class WordEncoder:
    """``ids(word)``: the word's token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        latin = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        self.as_bytes = str.maketrans({c: split(c)[0][0] for c in latin})
        self.stems: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def _stem(self, stem: str) -> bytes:
        found = self.stems.get(stem)
        if found is None:
            tokens = self.tokenizer.model.tokenize(stem.translate(self.as_bytes))
            found = np.array([t.id for t in tokens], dtype="<u4").tobytes()
            if len(self.stems) >= REMEMBERED_WORDS:
                self.stems.clear()
            self.stems[stem] = found
        return found

    def ids(self, word: bytes) -> bytes:
        plain = _PLAIN(word) if len(word) < 64 else None
        if plain:
            return self._stem(plain[1].decode().lower()) + (
                self._stem(plain[2].decode()) if plain[2] else b""
            )
        text = word.decode("utf-8", "replace")
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4"
        ).tobytes()

    def text_ids(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        words = text.split()
        known = self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        own = {}
        for word in set(words):
            own[word] = ids = known.get(word) or self.ids(word)
            if len(word) < 64:
                known[word] = ids
        return b"".join(map(own.__getitem__, words))

    def forget_words(self) -> None:
        """Free the words' ids, since a Python worker may go on to other work; stems stay."""
        self.words.clear()

    def pieces(self) -> list[bytes]:
        """The text of every id, by id."""
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        return [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer definition."""
    return WordEncoder(definition)
