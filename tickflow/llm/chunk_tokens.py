"""Token ids of whole texts through caches of chunks and words.

For tokenizers whose pre-tokenization drops white space and never looks
across it, a text's ids are the ids of its white-space separated chunks, one
after another.  Common chunks repeat over and over, so each task encodes a
chunk once, and a new chunk reuses the words it shares with earlier ones.

The rules are those of lower-casing BPE with word ends: a word is a run of
letters, one digit, a run of other characters or an English contraction.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

# Entries of the two caches, about 150 MB together in every running task.
CACHED_CHUNKS = 350_000
CACHED_WORDS = 350_000
# Longer chunks are rare and are encoded anew each time.
CACHED_BYTES = 40

_LETTER = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
_NUMBER = "0-9\xb2\xb3\xb9\xbc-\xbe"
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\s{_LETTER}{_NUMBER}]+")
# Characters that Python and the tokenizer lower and classify alike.
LATIN = re.compile("[\x21-\x7e\xa1-įı-ž]*")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for every byte.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


_BYTES = byte_characters()


def byte_level(text: str) -> str:
    """A text as byte-level vocabularies write it."""
    return text.encode().decode("latin-1").translate(_BYTES)


@lru_cache(maxsize=2)
def load(definition: str):
    """This process's tokenizer from the text of its JSON file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Words(dict):
    def __init__(self, model, id_type: np.dtype):
        super().__init__()
        self.model, self.id_type = model, id_type

    def __missing__(self, word: str) -> bytes:
        ids = np.array([t.id for t in self.model.tokenize(byte_level(word))], self.id_type).tobytes()
        if len(word) <= CACHED_BYTES:
            self[word] = ids
        return ids


class ChunkEncoder(dict):
    """Encodes texts to unsigned little-endian ids, two bytes each where the vocabulary allows.

    As a dictionary it maps a chunk to its ids, and encodes what it lacks.
    Make one for each task: idle workers then hold no caches.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self.words = _Words(self.tokenizer.model, self.id_type)

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        # "<|" may open a special token written out.
        if LATIN.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self.words.__getitem__, WORDS.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()
        if len(chunk) <= CACHED_BYTES:
            self[chunk] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text; a null text has none."""
        for cache, most in ((self, CACHED_CHUNKS), (self.words, CACHED_WORDS)):
            if len(cache) > most:
                cache.clear()
        # bytes.split() splits at the ASCII white space only, which every rule set agrees on.
        return b"".join(map(self.__getitem__, (text or b"").split()))
