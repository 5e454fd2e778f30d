"""A byte-pair vocabulary read from a tokenizer file, and its way of cutting up words."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

from followscope.llm.textbatch import Texts, WordResults, Words, byte_classes, byte_values, hash_words, split_words

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: No token reaches over ASCII white space, so the words between can be tokenized alone.
WORD_BYTES = byte_classes(b" \t\n\v\f\r")
#: Punctuation that never joins the letter before it in one token.
CLOSING = np.zeros(256, dtype=bool)
CLOSING[list(b'.,;:!?)"&%#$*')] = True



def _byte_characters() -> str:
    """The character that stands for each byte in byte-level pieces.

    Printable bytes of Latin-1 stand for themselves, the others for U+0100 and up, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


BYTE_CHARACTERS = _byte_characters()


def _lowered(letters: str) -> str:
    """The byte-level piece of a word in lower case."""
    return letters.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)


class Vocabulary:
    """Ids, merge ranks and special tokens of a `tokenizers` BPE file.

    Normalizing and splitting follow the file through the library's own
    components; merging is left to the operators.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError(f"{path}: only plain byte-pair vocabularies are supported")
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.specials = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.specials).items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        normalize = self.library.normalizer.normalize_str if self.library.normalizer else str
        split = self.library.pre_tokenizer.pre_tokenize_str
        self._pieces = lambda text: [piece for piece, _ in split(normalize(text))]
        #: Whether words of letters are one lower-case piece each.
        self._plain = self._pieces("AbCXyz\u00c9\u00df") == [_lowered("AbCXyz\u00c9\u00df")]
        closing = bytes(np.flatnonzero(CLOSING).tolist()).decode()
        #: Whether closing punctuation starts a piece, so that words can be cut before it.
        self._cuts = (
            all(self._pieces("ab" + c) == [*self._pieces("ab"), *self._pieces(c)] for c in closing)
            and not any(c in special for special in self.specials for c in closing)
        )
        self._special_bytes = {special.encode()[0] for special in self.specials}

    def word_results(self, texts: Texts, results: WordResults) -> tuple[Words, list, np.ndarray]:
        """Words that can be tokenized alone, results of the distinct ones, and for each word the index of its own.

        Where the vocabulary allows it, words are also cut between a letter and
        closing punctuation, and those that differ only in the case of A-Z count
        as one, which leaves far fewer to work on.
        """
        words = split_words(texts, WORD_BYTES)
        data = texts.data
        if self._cuts and len(data) > 2:
            closing = np.flatnonzero(CLOSING[data[2:]]) + 2
            last, lead = data[closing - 1], data[closing - 2]
            ascii_letter = ((last | 32) >= 97) & ((last | 32) <= 122)
            # Two-byte letters from U+00C0 to U+00FF, all but the signs for times and divided by.
            latin_letter = (lead == 0xC3) & (last >= 0x80) & (last <= 0xBF) & (last != 0x97) & (last != 0xB7)
            cuts = closing[ascii_letter | latin_letter]
            cuts = cuts[~np.isin(cuts, texts.offsets, assume_unique=False)]
            starts = np.sort(np.concatenate([words.starts, cuts]))
            ends = np.sort(np.concatenate([words.ends, cuts]))
            words = Words(starts, ends, np.searchsorted(starts, texts.offsets))
        fold = self._plain and not any((data == b).any() for b in self._special_bytes)
        found, index = results.of(texts, words, hash_words(texts, words, byte_values(fold)), fold)
        return words, found, index

    def pieces(self, word: bytes) -> list[str | int]:
        """Byte-level pieces of a word to be merged on their own, and ids of special tokens."""
        if self._plain and word.isalpha() and word.isascii():
            return [word.lower().decode()]
        text = word.decode("utf-8", "replace")
        if self._plain and text.isalpha() and max(text) < "\u0100":  # no letter to compose with another
            return [_lowered(text)]
        if self._special is None or not self._special.search(text):
            return self._pieces(text)
        out: list[str | int] = []
        for part in self._special.split(text):
            if part in self.specials:
                out.append(self.specials[part])
            elif part:
                out += self._pieces(part)
        return out

    def symbols(self, piece: str) -> list[str]:
        """Single characters of a piece, the last with the end-of-word suffix."""
        return [*piece[:-1], piece[-1] + self.suffix]

    @functools.cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        return {pair: rank for rank, pair in enumerate(self.merges)}

    @functools.cached_property
    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single characters by code point: within a piece, and at its end."""
        inner, last = np.zeros(0x200, dtype=np.int64), np.zeros(0x200, dtype=np.int64)
        for c in BYTE_CHARACTERS:
            inner[ord(c)], last[ord(c)] = self.ids[c], self.ids[c + self.suffix]
        return inner, last

    @functools.cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of all mergeable pairs of ids, their ranks and the ids they make."""
        left, right, made = (
            np.array([self.ids[t] for t in tokens], dtype=np.int64)
            for tokens in (
                [a for a, _ in self.merges],
                [b for _, b in self.merges],
                [a + b for a, b in self.merges],
            )
        )
        keys = left << 32 | right
        order = np.argsort(keys)
        return keys[order], order, made[order]


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once in each process."""
    return Vocabulary(path)
