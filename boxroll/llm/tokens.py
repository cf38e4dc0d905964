"""Token ids of texts by a tokenizer file, with each word tokenized once per worker.

The tokenizers split a text into words before they merge bytes, so a text's ids
are its words' ids in a row. Most words of a corpus repeat; keeping the ids of
the words met so far saves most of the work. Texts with white space other than
single spaces and line ends between words go to the tokenizer whole, which gives
the same ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache

#: White space other than space and line end, and the mark for a text's first word.
_OTHER_SPACE = re.compile("[\0\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_MARKS = ".,;:!?#$%&*"


class _Letters(dict):
    """How the tokenizer spells each character before it merges bytes, worked out on first use."""

    def __init__(self, spell: Callable[[str], str]) -> None:
        super().__init__()
        self.spell = spell

    def __missing__(self, code: int) -> str:
        self[code] = spelt = self.spell(chr(code))
        return spelt


class WordIds(dict):
    """Ids of each word as little-endian unsigned 32-bit integers, tokenized on first use.

    A word stands for itself after a space. One that follows a line end begins with it,
    and a text's first word with a null character. At most ``most_words`` are kept; later
    ones are tokenized whenever they occur.

    Where a text spells out one of the tokenizer's special markers, such as ``<|endoftext|>``,
    the tokenizer gives the marker's own id. With ``spell_markers`` it is taken as plain text,
    so that no document can end a training sequence.
    """

    def __init__(self, path: str, most_words: int = 700_000, spell_markers: bool = False) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = spell_markers
        self.model = self.tokenizer.model
        self.letters = _Letters(self._spell)
        self.most_words = most_words

    def _spell(self, text: str) -> str:
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return "".join(part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text))

    def whole(self, text: str) -> bytes:
        """The ids of ``text``, tokenized in one piece."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, text: str) -> bytes:
        """The same for a word. One of Latin letters alone is not split further, so only its merges are left to find."""
        letters = text[1:] if text[:1] == " " else text
        if letters.isalpha() and max(letters) < "\u0250":
            return array("I", [t.id for t in self.model.tokenize(text.translate(self.letters))]).tobytes()
        return self.whole(text)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem[-1:].isalnum():  # marks after a letter or digit are a word of their own
            ids = self[stem] + self["\0" + word[len(stem) :]]
            keep = len(word) < 8  # short ones are few and frequent
        else:
            ids = self._word(word[1:] if word[0] == "\0" else word if word[0] == "\n" else " " + word)
            keep = True
        if keep and len(self) < self.most_words:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        if not text:
            return b""
        words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words or "<|" in text or _OTHER_SPACE.search(text):
            return self.whole(text)
        words[0] = "\0" + words[0]
        return b"".join(map(self.__getitem__, words))


@cache
def word_ids(path: str, spell_markers: bool = False) -> WordIds:
    """One tokenizer and its words per worker process."""
    return WordIds(path, spell_markers=spell_markers)
