"""Encoding whole texts with a ``tokenizers`` vocabulary file, one word at a time.

A byte-pair vocabulary never merges across the boundaries of its pre-tokens, so
a text's ids are the ids of its words in a row. :class:`TextEncoder` splits and merges
each distinct chunk between spaces once and keeps the answer, which is several times
faster than merging every text from scratch. The merging itself is a function of one
pre-token: the library's own model by default.
"""

import json
import os
import re
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex

# Chunks that a worker keeps, in all its later tasks too; a full store is emptied.
CACHE_WORDS = 250_000
# Bytes that a worker takes on at once, if they are more than one row.
BATCH_BYTES = 4 << 20

# How byte-level vocabularies split a text before merging, for the regex module
# and, with the same result on usual words, for re.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FASTER = {r"[\p{L}]": r"[^\W\d_]", r"\p{L}+": r"[^\W\d_]+", r"[\p{N}]": r"\d", r"\p{N}+": r"\d+",
          r"[^\s\p{L}\p{N}]": r"(?:[^\s\w]|_)"}


# White space to Python but not to the library, and the mark between chunks.
SEPARATORS = "\x1c\x1d\x1e\x1f\0"


class UnusualWord(ValueError):
    """A chunk that has to be split together with its text, or by the exact pattern."""


def tokenizer_path(name: str) -> str:
    """File ``name`` in the folder that the setting TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def lower(text: str) -> str:
    """Composed and lower case, each character by itself (no final sigma)."""
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class TextEncoder(dict):
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    ``merge`` maps one pre-token, in byte letters, to its ids. Vocabularies
    without a normalizer keep white space; those with one lower the case and
    drop it. A text that spells a special token gets that token's id. The
    mapping itself holds the chunks learnt so far.
    """

    def __init__(self, path: str, merge: Callable[[str], list[int]] | None = None):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        tokenize = self.library.model.tokenize
        self.merge = merge or (lambda word: [t.id for t in tokenize(word)])
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.lowers = spec["normalizer"] is not None
        split = BYTE_LEVEL_SPLIT
        if self.lowers:
            split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split).findall
        for exact, fast in FASTER.items():
            split = split.replace(exact, fast)
        self.split_usual = re.compile(split).findall
        special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"])
        self.special = re.compile(f"({special})").split
        self.letters = {b: ord(c) for b, c in byte_letters().items()}
        self.space = chr(self.letters[ord(" ")])

    def _merged(self, word: str) -> bytes:
        if word.isascii() and word[word[:1] == " ":].isalpha():
            letters = word.replace(" ", self.space)  # the other letters stand for themselves
        else:
            letters = word.encode("utf-8").decode("latin-1").translate(self.letters)
        return array("I", self.merge(letters)).tobytes()

    def _words(self, chunk: str) -> list[str]:
        """The pre-tokens of ``chunk``, or what is before and after its last letter or digit.

        Neither letters alone nor punctuation at the end need the pattern.
        """
        if chunk[chunk[:1] == " ":].isalpha():
            return [chunk]
        stem = chunk.rstrip(string.punctuation)
        if stem != chunk and stem[-1:].isalnum():
            return [stem, chunk[len(stem):]]
        if not chunk.isascii() and any(unicodedata.category(c) in ("No", "Nl") for c in chunk):
            raise UnusualWord
        if chunk[:1] == " " and not chunk[1:2].strip():  # belongs to the white space after it
            raise UnusualWord
        return self.split_usual(chunk)

    def __missing__(self, chunk: str) -> bytes:
        words = self._words(chunk)
        if len(words) > 1:
            ids = b"".join([self[word] for word in words])
            if len(self) < CACHE_WORDS // 2:  # the other half is left to single words
                self[chunk] = ids
            return ids
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[chunk] = self._merged(chunk)
        return ids

    def _chunks(self, text: str) -> list[str]:
        """``text`` cut where words always end: at white space, or before a space that is kept."""
        return text.split() if self.lowers else text.replace(" ", "\0 ").split("\0")

    def _plain(self, text: str) -> bytes:
        if self.lowers:
            text = lower(text)
        if text and not any(c in text for c in SEPARATORS):
            try:
                return b"".join(map(self.__getitem__, self._chunks(text)))
            except UnusualWord:
                pass
        return b"".join([self.get(word) or self._merged(word) for word in self.split(text)])

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; none for an empty or null text."""
        if not text:
            return b""
        if "<|" not in text:
            return self._plain(text)
        return b"".join([
            array("I", [self.library.token_to_id(part)]).tobytes() if i % 2 else self._plain(part)
            for i, part in enumerate(self.special(text))
        ])


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``; what it has learnt lasts from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500,
                  size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` and ``size`` bytes, to bound what a worker
    holds at once. A row that is larger by itself comes alone."""
    for batch in batches:
        parts = [batch.slice(start, rows) for start in range(0, batch.num_rows, rows)][::-1]
        while parts:
            part = parts.pop()
            if part.num_rows > 1 and part.nbytes > size:
                half = part.num_rows // 2
                parts += [part.slice(half), part.slice(0, half)]
            else:
                yield part
