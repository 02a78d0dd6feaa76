"""Token counts of a byte-pair tokenizer without running its merges.

The tokenizer's merges make a transducer whose states are the tokens: an arc reads the characters of
the next token and adds one to the count.  That is possible because a sequence of tokens is the
tokenizer's own exactly when each two neighbours stay apart when encoded by themselves, so a word has
one path only.  White space returns the transducer to its first state, so a chunk of text acts on any
state only through its first and last word; the maps of successive chunks compose.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import AS_WRITTEN, SPACED, hashed_words, text_slices

CHUNK_BYTES = 1 << 18
#: Bytes of texts that are counted at once, and new words that are normalized in one call of the library.
TEXT_AT_ONCE, TOGETHER = 1 << 20, 200
#: Places for words with their counts, and pairs of neighbouring tokens from which a worker starts anew.
PLACES, KEPT_PAIRS = 1 << 22, 250_000
_SPACE = re.compile(rb"[ \t\n\r\x0b\x0c]")


class WordTransducer:
    """``count(word)`` for words in the tokenizer's own alphabet, from its merges."""

    def __init__(self, merges: list[tuple[str, str]], alphabet: list[str], suffix: str):
        self._suffix = suffix
        self._rank = {pair: k for k, pair in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in merges}
        self._made = {token: self._rank[pair] for token, pair in self._parts.items()}
        self._tokens = {t: t for t in (*alphabet, *self._parts)}
        #: By their first four characters, the length of the longest tokens.
        self._reach: dict[str, int] = {}
        for token in self._tokens:
            begun = token.removesuffix(suffix)
            if len(begun) > 3:
                self._reach[begun[:4]] = max(len(begun), self._reach.get(begun[:4], 0))
        self._apart: dict[tuple[str, str], bool] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens.  Their own merges are undone from the last one back, which shows
        each two symbols that were neighbours on the way; of equal merges the leftmost comes first."""
        key = left, right
        if key not in self._apart:
            if len(self._apart) > KEPT_PAIRS:
                self._apart.clear()
            until_left = until_right = len(self._rank)
            made_left, made_right = self._made.get(left, -1), self._made.get(right, -1)
            while not (joined := self._rank.get((left, right), until_right + 1) <= until_right and self._rank[left, right] < until_left):
                if made_left > made_right:
                    until_left, left = made_left, self._parts[left][1]
                    made_left = self._made.get(left, -1)
                elif made_right >= 0:
                    until_right, right = made_right, self._parts[right][0]
                    made_right = self._made.get(right, -1)
                else:
                    break
            self._apart[key] = not joined
        return self._apart[key]

    def count(self, word: str) -> int:
        """Tokens of one word: the arcs of its path.  Longer tokens are tried first; a place from which no token leads
        on is left for good, because only one path leads there."""
        tokens, apart, reach, end = self._tokens, self._apart, self._reach.get, len(word)
        path, at, last, closed = [], 0, "", set()
        stop = min(end, reach(word[:4], 3))
        while at < end:
            while stop > at:
                token = tokens.get(word[at:stop] if stop < end else word[at:] + self._suffix)
                if token is not None and stop not in closed and (not at or (apart[last, token] if (last, token) in apart else self.stay_apart(last, token))):
                    path.append((at, last))
                    at, last, stop = stop, token, min(end, stop + reach(word[stop:stop + 4], 3))
                    break
                stop -= 1
            else:
                closed.add(at)
                stop = at - 1
                at, last = path.pop()
        return len(path)


class TokenCounter:
    """Tokens of text for a tokenizer file whose model is byte-pair encoding and that drops white space.

    The counts of words between white space are kept in a table of fixed size, under the words' hashes; a
    new word takes the place of an older one."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or len(self._library.pre_tokenizer.pre_tokenize_str("a b")) != 2 \
                or any(" " in piece or "Ġ" in piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str("a b")):
            raise ValueError("counts need a byte-pair tokenizer that drops white space")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        merged = {a + b for a, b in merges}
        self._words = WordTransducer(merges, [t for t in model["vocab"] if t not in merged], model.get("end_of_word_suffix") or "")
        self._normal, self._split = self._library.normalizer, self._library.pre_tokenizer
        self._special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

        self._known, self._counts = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int32)

    def __getitem__(self, word: bytes) -> int:
        """Tokens of one word between white space."""
        text = word.decode()
        total = len(self._special.findall(text))
        for part in self._special.split(text) if total else (text,):
            for piece, _ in self._split.pre_tokenize_str(self._normal.normalize_str(part)):
                total += self._words.count(piece)
        return total

    def _count_together(self, words: list[bytes]) -> list[int]:
        """Tokens of each word; a piece belongs to the word that it begins in.  Where words hold special tokens, or
        blanks that only the normalized text shows, each is counted by itself."""
        text = b" ".join(words).decode()
        normal = self._normal.normalize_str(text)
        lengths = [len(w) + 1 for w in normal.split(" ")]
        if len(lengths) != len(words) or self._special.search(text):
            return [self[w] for w in words]
        totals, ends, at = [0] * len(words), list(accumulate(lengths)), 0
        for piece, (start, _) in self._split.pre_tokenize_str(normal):
            while start >= ends[at]:
                at += 1
            totals[at] += self._words.count(piece)
        return totals

    def _count_words(self, texts: list[bytes], offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tokens of the words with the ascending numbers ``at`` among those of all texts."""
        words, holder = [], np.searchsorted(offsets, at, side="right") - 1
        for i, own in zip(*np.unique(holder, return_index=True), strict=True):
            held, first = texts[i].split(), offsets[i]
            words += [held[k] for k in (at[own:np.searchsorted(holder, i, side="right")] - first).tolist()]
        return np.array([n for k in range(0, len(words), TOGETHER) for n in self._count_together(words[k:k + TOGETHER])], np.int32)

    def _count_short(self, texts: list[bytes]) -> np.ndarray:
        hashes, offsets = hashed_words(texts, SPACED, letters=AS_WRITTEN)
        place = (hashes % np.uint64(PLACES)).astype(np.int64)
        counts, new = self._counts[place], np.flatnonzero(self._known[place] != hashes)
        if len(new):
            _, first, again = np.unique(hashes[new], return_index=True, return_inverse=True)
            order = np.argsort(first)
            found = np.empty(len(first), np.int32)
            found[order] = self._count_words(texts, offsets, new[first[order]])
            counts[new] = found[again]
            self._known[place[new]], self._counts[place[new]] = hashes[new], counts[new]
        return np.diff(np.r_[0, np.cumsum(counts, dtype=np.int64)][offsets])

    def chunk_map(self, chunk: bytes) -> tuple[bytes, int | None, bytes]:
        """What a chunk does to the words around it: the end it gives to a word begun before, the tokens
        of its whole words, and the word it leaves open.  Without white space it only adds to an open word."""
        first = _SPACE.search(chunk)
        if not first:
            return chunk, None, b""
        last = max(chunk.rfind(c) for c in b" \t\n\r\x0b\x0c")
        return chunk[:first.start()], int(self._count_short([chunk[first.start():last]])[0]), chunk[last + 1:]

    def compose(self, one: tuple[bytes, int | None, bytes], two: tuple[bytes, int | None, bytes]) -> tuple[bytes, int | None, bytes]:
        """The map of two successive chunks; the order of composing does not matter."""
        if one[1] is None:
            return one[0] + two[0], two[1], two[2]
        if two[1] is None:
            return one[0], one[1], one[2] + two[0]
        between = one[2] + two[0]
        return one[0], one[1] + (self[between] if between else 0) + two[1], two[2]

    def _count_long(self, text: bytes) -> int:
        head, inner, tail = reduce(self.compose, (self.chunk_map(text[at:at + CHUNK_BYTES]) for at in range(0, len(text), CHUNK_BYTES)))
        return (self[head] if head else 0) + (inner or 0) + (self[tail] if tail else 0)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each text."""
        totals = self._count_short([t if len(t) <= CHUNK_BYTES else b"" for t in texts])
        for i, text in enumerate(texts):
            if len(text) > CHUNK_BYTES:
                totals[i] = self._count_long(text)
        return totals


@cache
def _counter(path: str) -> TokenCounter:
    """One counter per worker process, which all of its tasks share."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``.
    ``tokenizer`` is a file that every executor can read.  Null texts count as empty: no bytes, no tokens."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch, texts in text_slices(batches, "text", TEXT_AT_ONCE):
            whole = [t or b"" for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in whole], pa.int64()),
                                              pa.array(counter.count(whole), pa.int64())], [id_col, "n_bytes", "n_tokens"])

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
