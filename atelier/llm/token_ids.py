"""Token ids of whole texts, encoded once per distinct word.

Byte-level BPE vocabularies split a text at white space before they merge, so a
text without two white-space characters in a row can be cut at its spaces and
line ends, and each piece encoded alone, with the same ids. Words repeat, and
each worker keeps the ids of those it has met.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import numpy as np

_TWO_SPACES = re.compile(r"\s\s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

#: Distinct words whose ids a worker keeps.
KEPT_WORDS = 1_000_000
#: Marks that may end a word: a run of them is encoded apart from the letters before it. An apostrophe is not.
MARKS = string.punctuation.replace("'", "")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Ids of words that follow ``lead``, found when first asked for."""

    def __init__(self, encoder: Encoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if not letters.isalpha():
            ids = self.encoder.piece(self.lead + word)
        elif letters != word:
            ids = self[letters] + self.encoder.marks(word[len(letters) :])
        else:
            ids = self.encoder.letters(self.lead + word)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with the byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    Ids are those of the tokenizer itself, which also finds its special tokens where
    a text spells them out; such texts are encoded whole. ``width`` is the size of an
    id in bytes: two where the vocabulary allows it, else four.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        self.packed = [i.to_bytes(self.width, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.merges = self.tokenizer.model
        self.byte_letters = _byte_letters()
        self.first, self.later = _Words(self, ""), _Words(self, " ")
        self.marks = lru_cache(maxsize=10_000)(self.piece)
        self.line_end = self.piece("\n")

    def piece(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def letters(self, text: str) -> bytes:
        """Ids of letters with one space before them at most: a single unit that only needs merging."""
        units = text.encode().decode("latin-1").translate(self.byte_letters)
        return b"".join([self.packed[t.id] for t in self.merges.tokenize(units)])

    def encode(self, text: str | None) -> bytes:
        """Little-endian ids of a text; a null text has none."""
        if not text:
            return b""
        if self.special.search(text):
            return self.piece(text)
        if _TWO_SPACES.search(text):
            first, *rest = _BETWEEN_WORDS.split(text)
            return self.piece(first) + b"".join([self.later[x] for x in rest])
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, rest)))
        return self.line_end.join(lines)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)
