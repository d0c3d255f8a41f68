"""Token ids of whole texts, put together from cached words."""

from __future__ import annotations

import json
import struct
from functools import lru_cache
from unicodedata import normalize

import regex
import tiktoken
from tokenizers import Tokenizer

#: Words, and parts of words, kept per worker process.
CACHED = 300_000
#: Characters by which byte-level tokenizers write the bytes that are not printable in Latin-1.
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Up to here Python and every tokenizer compose and lower-case characters alike.
_BEYOND_LATIN = "\u0250"
#: Longer words, as in scripts without blanks, are not kept.
LONGEST_KEPT = 64
#: Stands for the mark that such a tokenizer puts at the end of a word.
WORD_END = "\0"


class _Filled(dict):
    """A dict that works out missing values. When it is full it starts anew, and takes back from its
    former content what is asked for again."""

    def __init__(self, value):
        super().__init__()
        self.value, self.former = value, {}

    def __missing__(self, key):
        found = self.former.get(key)
        if found is None:
            found = self.value(key)
        if len(key) > LONGEST_KEPT:
            return found
        if len(self) >= CACHED:
            self.former = dict(self)
            self.clear()
        self[key] = found
        return found


class WordTokens:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    A tokenizer that drops white space and encodes every part of its split pattern on its own gives a word
    the same ids wherever it stands, so each word is encoded once. Other tokenizers, and texts that spell
    out a special token, go through ``encode`` as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        form = json.loads(self.tokenizer.to_str())
        self.special = [token["content"].encode() for token in form["added_tokens"]]
        parts = (form["pre_tokenizer"] or {}).get("pretokenizers", [])
        by_word = (
            [p["type"] for p in parts] == ["Split", "ByteLevel"] and parts[0]["behavior"] == "Removed"
            and parts[0]["invert"] and not parts[1]["add_prefix_space"] and not parts[1]["use_regex"])
        # regex counts some control characters as \s that tokenizers does not
        self.pattern = (regex.compile(parts[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
                        if by_word else None)
        steps = (form["normalizer"] or {}).get("normalizers", [])
        self.lowers = [step["type"] for step in steps] == ["NFC", "Replace", "Lowercase"]
        self.keeps_letters = by_word and self.pattern.findall(LETTERS) == [LETTERS]
        self.merger = _rank_merger(form["model"]) if by_word else None
        self.words, self.parts = _Filled(self._word), _Filled(self._part)

    def ids(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.pattern is None or any(token in text for token in self.special):
            return _packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        return b"".join(map(self.words.__getitem__, text.split()))

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.lowers and (word.isascii() or max(text) < _BEYOND_LATIN):
            text = normalize("NFC", text).lower()
            if self.keeps_letters and text.isalpha() and word.isascii():
                return self._part(text)
        elif self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(text)))

    def _part(self, part: str) -> bytes:
        if self.merger and WORD_END not in part:
            return _packed(self.merger.encode_ordinary(part + WORD_END))
        own = part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return _packed([token.id for token in self.model.tokenize(own)])


def _rank_merger(model: dict) -> tiktoken.Encoding | None:
    """A faster encoder of single words for byte-pair models that number their tokens in the order of their
    merges: the pair that makes the token with the smallest id is then always merged first. None for others."""
    suffix, vocabulary = model.get("end_of_word_suffix"), model["vocab"]
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model.get("merges", ())]
    if not suffix or not merged or merged != sorted(set(merged)):
        return None
    byte = {chr(code): bytes([value]) for value, code in BYTE_CHARACTERS.items()}
    ranks = {}
    for token, number in vocabulary.items():
        stem, end = (token.removesuffix(suffix), WORD_END.encode()) if token.endswith(suffix) else (token, b"")
        if all(c in byte or c.isprintable() and ord(c) < 256 for c in stem):
            ranks[b"".join(byte.get(c) or c.encode("latin-1") for c in stem) + end] = number
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, loaded once per worker process."""
    return WordTokens(path)
