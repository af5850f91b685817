"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import regex

DEFAULT_FILE = "byte_bpe_50k.json"

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space

# How byte-level vocabularies split a text before any merge: English clitics, then runs of
# letters, numbers or other signs with an optional leading blank, then white space.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LEADING_BLANK = regex.compile(rf" (?=[^{SPACE}])")
BLANK_BEFORE_SPACE = re.compile(rf" (?:[{SPACE}]|\Z)")


@dataclass(frozen=True)
class ByteVocabulary:
    """Token bytes by id, merges as (left id, right id, merged id) in rank order, special strings."""

    labels: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]


class PieceMemory:
    """Values of texts put together from remembered values of their pieces.

    No pre-token crosses a blank that stands before a visible character, so a text may be cut
    at such blanks and each distinct piece worked out once. ``encode`` gives the values of a
    list of pre-tokens, ``combine`` joins the values of a piece's pre-tokens, ``special`` gives
    the value of a special id. Past ``limit`` pieces the newer half is forgotten.
    """

    def __init__(self, vocabulary: ByteVocabulary, encode: Callable[[list[str]], Iterable], combine: Callable,
                 special: Callable[[int], object], limit: int = 500_000) -> None:
        self.vocabulary, self.encode, self.combine, self.limit = vocabulary, encode, combine, limit
        self.specials = {s: special(i) for s, i in vocabulary.specials.items()}
        strings = sorted(vocabulary.specials, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, strings)) + ")") if strings else None
        self.known: dict[str, object] = dict(self.specials)

    def cut(self, text: str) -> list[str]:
        """The pieces of a text without their leading blanks; one that had none is marked by a blank."""
        if self.special_split is not None and any(s in text for s in self.specials):
            parts = self.special_split.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.cut(part))]
        pieces = text.split(" ")
        if BLANK_BEFORE_SPACE.search(text):
            pieces = LEADING_BLANK.split(text)
        pieces[0] = " " + pieces[0]
        return pieces

    def values(self, texts: list[str]) -> list[list]:
        """For each text, the values of its pieces in order."""
        cut = [self.cut(t) for t in texts]
        found = [list(map(self.known.get, pieces)) for pieces in cut]
        lacking = [i for i, values in enumerate(found) if None in values]
        new = {p for i in lacking for p, value in zip(cut[i], found[i]) if value is None}
        if len(self.known) + len(new) > self.limit:
            # Frequent pieces are met early, so the older half is worth keeping.
            self.known = self.specials | dict(islice(self.known.items(), self.limit // 2))
            lacking, new = range(len(cut)), {*chain.from_iterable(cut)}.difference(self.known)
        words = {p: self.pre_tokens(p) for p in new}
        distinct = [*{*chain.from_iterable(words.values())}]
        encoded = dict(zip(distinct, self.encode(distinct)))
        self.known.update((p, self.combine(map(encoded.__getitem__, w))) for p, w in words.items())
        for i in lacking:
            found[i] = list(map(self.known.__getitem__, cut[i]))
        return found

    @staticmethod
    def pre_tokens(piece: str) -> list[str]:
        if piece.isalpha():
            return [" " + piece]
        if piece[-1:] in (",", ".") and piece[:-1].isalpha():
            return [" " + piece[:-1], piece[-1]]
        return PRE_TOKEN.findall(piece[1:] if piece[:1] == " " else " " + piece)


def default_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def load_vocabulary(path: str) -> ByteVocabulary:
    """Read a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Printable bytes stand for themselves in token strings; the others follow from code point 256.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    specials = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocab = content["model"]["vocab"]
    labels = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
    for token, number in vocab.items():
        if token not in specials:
            labels[number] = bytes(byte_of[c] for c in token)
    for token, number in specials.items():
        labels[number] = token.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    return ByteVocabulary(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], specials)
