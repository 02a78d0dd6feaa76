"""Token ids of a corpus as compressed byte planes with a chunk index.

A file holds chunks of whole documents in ascending id order.  The ids of a chunk are cut into
blocks of fixed size; of each block all first bytes are stored together, then all second bytes and
so on, each plane compressed by itself, so the nearly constant high bytes take no room.  The chunks
are rows of Parquet files, which any store that Spark writes to can hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import text_slices

BLOCK_IDS = 1 << 16
#: Ids from which a chunk is closed; a longer document is a chunk by itself.
CHUNK_IDS = 1 << 18
#: Words from which a worker begins to forget those it no longer meets.
KEPT_WORDS = 300_000
#: Bytes of texts that are encoded at once.
TEXT_AT_ONCE = 4 << 20

CHUNKS = "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class WordEncoder:
    """The tokenizers library with its results kept per word, for tokenizers that drop white space: there
    a text's ids are its words' ids in a row.  Ids are little-endian unsigned 32-bit numbers.

    Where the tokenizer ignores case and keeps marks apart from letters, so do the words, which leaves far fewer
    to learn.  When enough words are kept, those not used again until the next time are forgotten."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library, self._ids, self._before = Tokenizer.from_file(path), {}, {}
        self._model = self._library.model
        self._names = [i.to_bytes(4, "little") for i in range(max(self._library.get_vocab().values()) + 1)]
        if self._encoded(" a \n b ") != self._encoded("a") + self._encoded("b"):
            raise ValueError("encoding by words needs a tokenizer that drops white space")
        added = [t.content for t in self._library.get_added_tokens_decoder().values()]
        #: Latin letters that the tokenizer treats one by one, with the model's spelling of each.
        self._spelling = {} if any(t.isalpha() for t in added) else self._find_letters()
        self._letters = frozenset(map(chr, self._spelling))
        self._ignores_case = all(self._spelling.get(ord(c)) == c.lower() for c in ascii_letters)
        #: Marks that are apart from a letter before them, whatever follows.
        marks = [c for c in punctuation if c != "'" and self._encoded(f"a{c} a{c}a a{c}{c}1") == self._encoded(f"a {c} a {c}a a {c}{c}1")]
        self._marked = f"([{''.join(sorted(self._letters))}])([{re.escape(''.join(marks))}])" if self._letters and marks else None
        #: Texts to be left as they are: with added tokens, or with accents that compose with small letters only.
        self._fixed = "|".join([r"\p{M}", *map(re.escape, added)])

    def _encoded(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _find_letters(self) -> dict[int, str]:
        normalizer, split, spelling = self._library.normalizer, self._library.pre_tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(0x250))) if split else ():
            alone, inside = ([piece for piece, _ in split.pre_tokenize_str(normalizer.normalize_str(t) if normalizer else t)]
                             for t in (letter, f"a{letter}a"))
            if inside == [f"a{''.join(alone)}a"] and self._encoded(f"a{letter}a") == [t.id for t in self._model.tokenize(inside[0])]:
                spelling[ord(letter)] = "".join(alone)
        return spelling

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if self._letters.issuperset(word):
                found = self._model.tokenize(word if word.isascii() and word.islower() else word.translate(self._spelling))
                self._ids[word] = b"".join([self._names[t.id] for t in found])
            else:
                others.append(word)
        for at in range(0, len(others), 200):
            self._encode_together(others[at:at + 200])

    def _encode_together(self, words: list[str]) -> None:
        """Encodes the words as one text; each token belongs to the word that its first character is in."""
        found = self._library.encode(" ".join(words), add_special_tokens=False)
        behind = np.cumsum([len(w) + 1 for w in words])
        ends = (4 * np.searchsorted([start for start, _ in found.offsets], behind)).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self._ids.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=False))

    def _find(self, words: list[str]) -> list[bytes]:
        """The ids of each of the different words."""
        found = list(map(self._ids.get, words))
        missing = [w for w, ids in zip(words, found, strict=True) if ids is None]
        kept = list(map(self._before.get, missing))
        self._ids.update((w, ids) for w, ids in zip(missing, kept, strict=True) if ids is not None)
        self._learn([w for w, ids in zip(missing, kept, strict=True) if ids is None])
        return [self._ids[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]

    def _words(self, texts: list[bytes]) -> pa.LargeListArray:
        whole = plain = pa.array(texts, pa.large_binary()).cast(pa.large_string())
        if self._ignores_case:
            plain = pc.ascii_lower(plain)
        if self._marked:
            plain = pc.replace_substring_regex(plain, self._marked, r"\1 \2")
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(whole, self._fixed, ignore_case=True), whole, plain))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text.  A word is looked up once for all texts."""
        if len(self._ids) > KEPT_WORDS:
            self._ids, self._before = {}, self._ids
        split = self._words(texts)
        words = split.flatten().dictionary_encode()
        found = self._find(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        return pc.binary_join(type(split).from_arrays(split.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, which all of its tasks share."""
    return WordEncoder(path)


def pack_ids(ids: bytes) -> list[bytes]:
    """The compressed planes of all blocks, four for each block."""
    pack, numbers = zstandard.ZstdCompressor(level=1), np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [pack.compress(numbers[at:at + BLOCK_IDS, plane].tobytes()) for at in range(0, len(numbers), BLOCK_IDS) for plane in range(4)]


def unpack_ids(planes: list[bytes]) -> bytes:
    """The ids that ``pack_ids`` was given."""
    unpack = zstandard.ZstdDecompressor()
    return b"".join(np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes[at:at + 4]], axis=1).tobytes()
                    for at in range(0, len(planes), 4))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text, appends ``end_id`` to each and writes the chunks below ``path``.  Null texts are
    only an end; rows of one id follow each other in the order of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        part, first, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        names, ids, size = [], [], 0

        def chunk() -> pa.RecordBatch:
            row = {"part": part, "first": first, "n_ids": size // 4, "doc_ids": names, "lengths": [len(i) // 4 for i in ids], "planes": pack_ids(b"".join(ids))}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

        for rows, texts in text_slices(batches, "text", TEXT_AT_ONCE):
            for name, found in zip(rows.column(0).to_pylist(), encoder.encode([t or b"" for t in texts]), strict=True):
                names.append(name)
                ids.append(found + end)
                size += len(found) + 4
                if size >= 4 * CHUNK_IDS:
                    yield chunk()
                    first, names, ids, size = first + size // 4, [], [], 0
        if names:
            yield chunk()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, CHUNKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``,
    the document's ids as little-endian unsigned 32-bit numbers."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before, offsets = 0, []
    for row in chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        offsets.append((row.part, before))
        before += row.n
    offsets = spark.createDataFrame(offsets, "part int, offset long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, lengths, planes = (c[row].as_py() for c in batch.columns)
                ids, ends = unpack_ids(planes), np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(ends - lengths + start), pa.array(lengths, pa.int64()),
                     pa.array([ids[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), lengths, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return chunks.join(F.broadcast(offsets), "part").select(F.col("first") + F.col("offset"), "doc_ids", "lengths", "planes").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
