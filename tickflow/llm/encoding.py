"""Token ids of whole texts, encoded in tasks with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# White space other than spaces and newlines.
_OTHER_SPACE = (r"[\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
# Letters whose form no normalisation but lower-casing changes.
_LETTERS = ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_PLAIN = rf"^ ?[{_LETTERS}]+$"
# Kinds of bytes in UTF-8: spaces, newlines, closing punctuation, ASCII letters, all others.
_SPACE, _NEWLINE, _CLOSING, _LETTER, _OTHER = range(5)
_KINDS = bytes(_SPACE if c == " " else _NEWLINE if c == "\n" else _CLOSING if c in '.,;:!?)"%&#*$' else _LETTER if c in ascii_letters else _OTHER
               for c in map(chr, range(256)))
_CACHED_PARTS = 300_000
# Longer parts hardly repeat, as in texts without spaces, and are not remembered.
_CACHED_BYTES = 64
_CHARACTERS_AT_ONCE = 1 << 22
_WORDS_AT_ONCE = 1000
# Stands between words that are merged in one call, and is part of no merge.
_MARK = "\0"
# Added to the code of a letter, or of a symbol of the model, that ends its word.
_LAST = 0x100000


def _joined(ids: np.ndarray, ends: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of ``ids`` behind one another, and where each ends. Run ``i`` is ``ids[ends[i]:ends[i + 1]]``."""
    start = ends[picked]
    length = ends[picked + 1] - start
    out = np.cumsum(length)
    at = np.repeat(start - out + length, length)
    at += np.arange(len(at))
    return ids[at], out


def _cut(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Parts of all texts behind one another, and the number of the part with which each text begins (and the last ends).

    A part begins in front of a run of spaces and newlines, behind a newline that stands
    alone, and between a letter and closing punctuation that ends a part.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    size = offsets[-1]
    raw = data.to_pybytes()[:size] if size else b""
    kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
    raw = np.frombuffer(raw, np.uint8)
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    space = np.append(kinds <= _NEWLINE, False)
    runs = space.copy()
    runs[1:] &= ~space[:-1] | first[1:]
    first |= runs
    behind = np.flatnonzero(runs[:-1] & (kinds == _NEWLINE)) + 1
    first[behind[~space[behind]]] = True
    edges = np.flatnonzero(np.diff(kinds == _CLOSING, prepend=False, append=False))
    closing = edges[::2][first[edges[1::2]]]
    closing = closing[~first[closing]]
    # In UTF-8, the other letters are 0xC3 and one more byte; two such characters are signs.
    accented = (raw[closing - 2] == 0xC3) & (raw[closing - 1] >= 0x80) & (raw[closing - 1] != 0x97) & (raw[closing - 1] != 0xB7)
    first[closing[accented | (kinds[closing - 1] == _LETTER)]] = True
    bounds = np.flatnonzero(first)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data), np.searchsorted(bounds, offsets)


class WordMerger:
    """Merges many words of common letters in one call of the tokenizer's model.

    The model is the tokenizer's own with one more symbol, which keeps words apart. Where
    the last symbol of a word has a form of its own, that form becomes a single character.
    """

    def __init__(self, tokenizer, model: dict):
        from tokenizers import Tokenizer, models

        suffix = model.get("end_of_word_suffix") or ""

        def form(token: str) -> str:
            if not suffix or not token.endswith(suffix) or token == suffix:
                return token
            token = token.removesuffix(suffix)
            return token[:-1] + chr(_LAST + ord(token[-1]))

        def split(word: str) -> str:
            """What the tokenizer hands to its model for a single word."""
            if tokenizer.normalizer:
                word = tokenizer.normalizer.normalize_str(word)
            return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word))

        vocabulary = {form(token): i for token, i in model["vocab"].items()}
        self.mark = max(vocabulary.values()) + 1
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merger = Tokenizer(models.BPE(vocab=vocabulary | {_MARK: self.mark}, merges=[(a, form(b)) for a, b in merges], cache_capacity=0))
        self.forms = {ord(c): split(c) for c in _LETTERS}
        self.forms |= {_LAST + c: form(x + suffix) for c, x in self.forms.items()}
        self.forms[ord(" ")] = split(" a").removesuffix(split("a"))
        self.last = {c: chr(_LAST + ord(c)) for c in _LETTERS} if suffix else {}

    @staticmethod
    def serves(model: dict) -> bool:
        """Whether words of the model can be merged side by side."""
        return model["type"] == "BPE" and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "ignore_merges")) and _MARK not in model["vocab"]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words behind one another, and the number of each word's ids."""
        if self.last:
            words = [w[:-1] + self.last[w[-1]] for w in words]
        texts = [_MARK.join([*words[at:at + _WORDS_AT_ONCE], ""]).translate(self.forms) for at in range(0, len(words), _WORDS_AT_ONCE)]
        found = self.merger.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(e.ids, np.uint32) for e in found]])
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1


class TextEncoder:
    """Encodes the different pieces of many texts once and remembers the ids of parts it has seen.

    Exact for tokenizers that split a text into words before merging: a cut in front of
    white space, behind a single newline, or between a letter and closing
    punctuation, is then always a token boundary. Texts with white space other than spaces
    and newlines are encoded whole. Special tokens written out in a text are encoded as such.

    ``code`` is the ``struct`` code of an id in the output: ``I`` (32 bits) or ``H`` (16).
    """

    def __init__(self, tokenizer_json: str, code: str = "I"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.merger = WordMerger(self.tokenizer, model) if WordMerger.serves(model) else None
        self.type = np.dtype(f"<{code}")
        # Part i has the ids from ends[i] to ends[i + 1].
        self.parts = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, self.type), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _new(self, parts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts not seen before, behind one another, and where each begins and the last ends."""
        plain = pc.match_substring_regex(parts, _PLAIN) if self.merger else pa.array(np.zeros(len(parts), bool))
        words, others = (parts.filter(x).to_numpy(zero_copy_only=False).tolist() for x in (plain, pc.invert(plain)))
        found = [encode(texts) for texts, encode in ((words, self.merger and self.merger.merge), (others, self._whole)) if texts]
        ids = np.concatenate([np.zeros(0, self.type), *[i.astype(self.type) for i, _ in found]])
        ends = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *[n for _, n in found]])))
        # Back to the order of the parts.
        place = np.empty(len(parts), np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(parts))
        ids, ends = _joined(ids, ends, place)
        return ids, np.append(0, ends)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = {}
        column = pa.array(texts, pa.large_string())
        for i in np.flatnonzero(pc.match_substring_regex(column, _OTHER_SPACE)).tolist():
            whole[i] = self._whole([texts[i]])[0].astype(self.type).tobytes()
        if whole:
            column = pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string())
        parts, bounds = _cut(column)
        # Remembered parts come first, so they keep their numbers and new ones follow.
        known = len(self.parts)
        found = pa.concat_arrays([self.parts, parts]).dictionary_encode()
        new_ids, new_ends = self._new(found.dictionary[known:])
        ids, ends = np.concatenate([self.ids, new_ids]), np.append(self.ends, self.ends[-1] + new_ends[1:])
        # Parts seen early are the frequent ones: they stay.
        if known < _CACHED_PARTS:
            kept = np.flatnonzero(pc.binary_length(found.dictionary).to_numpy() <= _CACHED_BYTES)[:_CACHED_PARTS]
            self.parts = found.dictionary.take(pa.array(kept))
            self.ids, kept_ends = _joined(ids, ends, kept)
            self.ends = np.append(0, kept_ends)
        ids, ends = _joined(ids, ends, found.indices.to_numpy()[known:])
        bounds = np.append(0, ends)[bounds].tolist()
        return (whole[i] if i in whole else ids[a:b].tobytes() for i, (a, b) in enumerate(zip(bounds, bounds[1:])))

    def each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Little-endian ids of each text; none for a null text. Only some million characters are held at once."""
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= _CHARACTERS_AT_ONCE:
                yield from self._encode(part)
                part, size = [], 0
        if part:
            yield from self._encode(part)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        return list(self.each(texts))


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str, code: str) -> TextEncoder:
    """The process's encoder: tasks that run one after another share what it remembers."""
    return TextEncoder(tokenizer_json, code)


def read_tokenizer(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def vocabulary_size(tokenizer_path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path).get_vocab_size()


def token_ids(text: Column, tokenizer_path: str, end_id: int, code: str = "I") -> Column:
    """Ids of ``text`` and ``end_id`` behind them, little-endian, each packed as ``code`` says.

    ``tokenizer_path`` is read where this function is called and sent to the tasks.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    end = np.array([end_id], f"<{code}").tobytes()

    @F.pandas_udf(BinaryType())
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([x + end for x in encoder(tokenizer_json, code).encode(texts)], dtype=object)
    return ids(text)
