"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os

import numpy as np

# Distinct words remembered per worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes text with a tokenizer that never joins characters across white space.

    The ids equal those of the tokenizer on the whole text without special tokens added.
    Texts are cut at blanks and line feeds only, so a piece may hold other white space; it is
    then encoded as it stands.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters: dict[str, str] = {}
        self._ids: dict[str, bytes] = {"": b""}

    def _in_vocabulary_letters(self, word: str) -> str:
        """The word with its non-ASCII letters spelled as the vocabulary spells their bytes."""
        out = []
        for letter in word:
            if letter not in self._letters:
                self._letters[letter] = self._byte_level.pre_tokenize_str(letter)[0][0]
            out.append(self._letters[letter])
        return "".join(out)

    def _encode_word(self, word: str) -> bytes:
        core = word.rstrip(".,").lower()
        tail = word[len(core):]
        # Plain Latin letters, perhaps with stops behind them, need no normalization.
        if core.isalpha() and max(core) < "ɐ" and len(core) + len(tail) == len(word) and len(tail) < 2:
            parts = [core if core.isascii() else self._in_vocabulary_letters(core), tail]
            ids = [t.id for part in parts if part for t in self._model.tokenize(part)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        known = self._ids
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known[""] = b""
        for word in set(words):
            if word not in known:
                known[word] = self._encode_word(word)
        return b"".join([known[w] for w in words])

    def count(self, text: str) -> int:
        """The number of the text's tokens."""
        return len(self.encode(text)) // 4


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, made once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
