"""Token ids and token positions of whole texts, with each distinct word encoded once.

The vocabulary ``word_bpe_49k.json`` never joins characters across white space,
so a text's tokens are those of its words in turn. Words
repeat far more often than they are new, which makes a lookup per word much
cheaper than running the tokenizer over every text. The result is the same
as encoding the text in one call. With any other vocabulary, whole texts are
encoded, because its tokens may reach across white space.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from functools import lru_cache
from pathlib import Path
from string import punctuation
from unicodedata import is_normalized, normalize

from tokenizers import Tokenizer, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"
#: The SHA-256 of that file, the one vocabulary whose texts are encoded word by word.
WORD_VOCABULARY = "53fa9d558ea625daafcd57cd61e7be7b3c7043ea584b22d09575cf5ea9131b0a"

#: Words kept before a cache starts anew, about 80 MB. Each task empties its worker's cache
#: when it ends: frequent words are soon there again, and idle workers hold no memory.
KEPT_WORDS = 320_000
#: Longer words are encoded each time and not kept.
LONGEST_KEPT = 40
#: Marks that may follow a word's letters as a unit of their own; an apostrophe may begin a suffix.
END_MARKS = punctuation.replace("'", "")


def words_of(text: str) -> list[str]:
    """The words of ``text``; one character, a space or a line end, lies between two of them."""
    return text.replace("\n", " ").split(" ")


class _Words(dict):
    """What ``_encode`` gives for a word, computed when the word is first looked up."""

    def __init__(self, path: str):
        super().__init__()
        self.by_word = hashlib.sha256(Path(path).read_bytes()).hexdigest() == WORD_VOCABULARY
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def parts(self, text: str) -> list[str]:
        """What of ``text`` is encoded at once: each word, or all of it."""
        return words_of(text) if self.by_word else [text]

    def __missing__(self, word: str) -> bytes:
        found = self._encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found

    def _encode(self, word: str) -> bytes:
        raise NotImplementedError


class WordIds(_Words):
    """A word's token ids as little-endian unsigned 32-bit numbers."""

    def _encode(self, word: str) -> bytes:
        if not self.by_word:
            pass
        elif word.isalpha():
            # Letters alone are one unit for the merge model; case is folded letter by
            # letter, which only a capital sigma would make depend on its neighbours.
            lower = word if "Σ" in word else word.lower()
            if lower != word:
                return self[lower]
            if word.isascii():
                return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
            if word.islower() and is_normalized("NFC", word):
                return array("I", [t.id for t in self.model.tokenize(self.as_bytes(word)[0][0])]).tobytes()
        else:
            # Some letters turn into a letter and a combining mark, which marks after it would join.
            letters = word.rstrip(END_MARKS)
            if letters.isalpha() and (letters.isascii() or normalize("NFC", letters.lower()).isalpha()):
                return self[letters] + self[word[len(letters) :]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.parts(text)))

    def count(self, text: str) -> int:
        return sum(map(len, map(self.__getitem__, self.parts(text)))) // 4


class WordSpans(_Words):
    """The start and end of each of a word's tokens, in characters from the word's start."""

    def _encode(self, word: str) -> bytes:
        plain = self.by_word and word.isascii() and word.isalpha()
        if plain and word.islower():
            spans = [t.offsets for t in self.model.tokenize(word)]
        elif plain:
            return self[word.lower()]
        else:
            spans = self.tokenizer.encode(word, add_special_tokens=False).offsets
        return array("I", [at for span in spans for at in span]).tobytes()


def vocabulary_path(path: str | None) -> str:
    """``path``, or the standard vocabulary in the folder that TOKENIZER_DIR names here."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=1)
def word_ids(path: str | None = None) -> WordIds:
    """This process's tokenizer with its id cache; Spark keeps its Python workers for later tasks."""
    return WordIds(vocabulary_path(path))


@lru_cache(maxsize=1)
def word_spans(path: str | None = None) -> WordSpans:
    return WordSpans(vocabulary_path(path))
