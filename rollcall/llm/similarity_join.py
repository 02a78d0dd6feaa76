"""Documents linked by the Jaccard similarity of their word n-grams.

The join is exact.  An n-gram that few texts hold is a key by itself; frequent n-grams (shared
passages, large groups of near copies) are keys only in combination.  These facts make that complete
for a similarity s, where a text of n n-grams shares at least s * n of them with any partner:

- Single keys are taken from one fixed part of the hash space.  A text with more rare n-grams there
  than it can lack in a partner shares one of them with it, whatever the partner holds.  The larger
  text of a pair lacks at most (1 - s) * n, the smaller one (1 - s) / (1 + s) * n.
- Where both have fewer, the same is done among these texts only, with all of their n-grams.
- Pairs that are still left are found by combinations of n-grams.  Their prefixes are extended to the
  whole set and dealt into more groups than there can be n-grams in which partners differ, about four
  to a group; the texts then hold the same n-grams in one group, whose combination is a key.
- Where links are counted, all texts of one combination are compared, in blocks of bounded size.
- Where only the components are asked for, each text of a combination is first compared with one text
  only; what is still in different components afterwards is compared in full, but for pairs whose rare
  n-grams, of which they have none in common, rule them out.  A large group of near copies so costs a
  comparison per member, not per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SharedTables, connected_components, semi_join
from .words import SPACED, hashed_runs, hashed_words, mix, text_slices

#: Share of the hash space whose n-grams serve as single keys, and the texts from which one is frequent.
SINGLE_SHARE, FREQUENT = 0.3, 8
#: Bytes of text that a task turns into n-grams at once, about.
TEXT_AT_ONCE = 2 << 20
#: Single keys that a task looks through together for frequent ones.
KEYS_AT_ONCE = 1 << 18
#: Keys of a text by which its pairs are kept from meeting more than once.
LEAST_KEYS = 16
#: Groups beyond those that partners can differ in, as a share of these, because some groups stay empty.
SPARE = 0.08
#: Texts of one combination that a task compares with the others at once, about.
COMPARED = 500


def ngram_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text of fewer than ``size`` words is one n-gram."""
    words, offsets = hashed_words(texts, SPACED)
    runs = hashed_runs(words, size)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        else:
            yield hashed_runs(words[start:end], end - start) if end > start else np.empty(0, np.uint64)


def set_key(ngrams: np.ndarray) -> int:
    """One signed 64-bit number for a whole set, equal for equal sets."""
    return int(mix(np.array([ngrams.sum(dtype=np.uint64) + np.uint64(len(ngrams))]))[0].astype(np.int64))


def _least_overlap(n: np.ndarray, s: Fraction) -> np.ndarray:
    """The n-grams that a set of n shares with a partner at least."""
    return -(-n * s.numerator // s.denominator)


def _combination_keys(ngrams: np.ndarray, s: Fraction) -> np.ndarray:
    """Keys of several n-grams each.  Partners differ in size by at most the factor s, so they are in the
    same or neighbouring size classes; keys are made for a set's own class and the next.  A set whose
    n-grams fill too few groups is dealt anew, until they fill enough: of two partners, the one that
    needs fewer deals meets the other there."""
    n, found = len(ngrams), []
    level = int(math.log(n) / -math.log(s) + 1e-9)
    for at in (level, level + 1):
        apart = int(float(1 / s) ** at * float((1 - s) / s) + 1e-6)
        groups, deal, filled = apart + 1 + math.ceil(SPARE * apart), 0, 0
        while filled <= apart:
            dealt = mix(ngrams + np.uint64(deal))
            group = (dealt % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
            found.append(mix(np.add.reduceat(mix(dealt[order]), starts) + np.uint64(at)))
            deal, filled = deal + 1, len(starts)
    return np.unique(np.concatenate(found))


def _sketch(ngrams: np.ndarray) -> bytes:
    """For each of at least two slots per n-gram, whether an odd number of the n-grams falls into it."""
    slots = 64 << max(0, (len(ngrams) - 1) // 32).bit_length()
    odd = np.bincount((ngrams & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _differing(x: bytes, y: bytes) -> int:
    """At most the number of n-grams that only one of two sets has, from their sketches."""
    if len(x) < len(y):
        x, y = y, x
    one, slots = int.from_bytes(x, "little"), len(x) * 8
    while slots > len(y) * 8:
        slots //= 2
        one = (one >> slots) ^ (one & ((1 << slots) - 1))
    return (one ^ int.from_bytes(y, "little")).bit_count()


def _with_sets(docs: DataFrame, id_col: str, text_col: str, size: int, whole: bool) -> DataFrame:
    """``id, set_key, n`` and the hashes of the set: all, or those that can be single keys."""
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = np.uint64(int(SINGLE_SHARE * 2**64))
        for batch, texts in text_slices(batches, "text", TEXT_AT_ONCE):
            keys, counts, hashes = [], [], []
            for ngrams in ngram_sets(texts, size):
                keys.append(set_key(ngrams))
                counts.append(len(ngrams))
                hashes.append((ngrams if whole else ngrams[:np.searchsorted(ngrams, bound)]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(hashes, pa.binary())],
                ["id", "set_key", "n", "hashes"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"id {kind.simpleString()}, set_key long, n long, hashes binary")


def _single_keys(sets: DataFrame) -> DataFrame:
    """One row per single key and set; copies within a task are dropped before the shuffle.  Of a key that is
    frequent within ``KEYS_AT_ONCE`` keys, only so many rows go out that its receiver knows it as frequent.
    How many such keys a set has besides is one row, with that number below zero as ``n``."""

    def sent(key: np.ndarray, held: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(key, kind="stable")
        key, held, n = key[order], held[order], n[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        needed = np.arange(len(key)) - np.repeat(starts, np.diff(np.r_[starts, len(key)])) < FREQUENT
        often, times = np.unique(held[~needed], return_counts=True)
        columns = (key[needed], often), (held[needed], often), (n[needed], -times.astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["key", "set_key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting, keys = [], 0
        for batch in batches:
            for k, n, h in zip(*batch.columns, strict=True):
                k = k.as_py()
                if k not in seen and len(h.as_buffer()):
                    seen.add(k)
                    own = np.frombuffer(h.as_buffer(), np.int64)
                    waiting.append((own.copy(), k, n.as_py()))
                    keys += len(own)
                if keys >= KEYS_AT_ONCE:
                    yield sent(*_spread(waiting))
                    waiting, keys = [], 0
        if keys:
            yield sent(*_spread(waiting))

    return sets.select("set_key", "n", "hashes").mapInArrow(run, "key long, set_key long, n int")


def _spread(sets: list[tuple[np.ndarray, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of all sets, with the set and its size beside each."""
    keys, held, n = zip(*sets, strict=True)
    lengths = [len(k) for k in keys]
    return np.concatenate(keys), np.repeat(np.array(held, np.int64), lengths), np.repeat(np.array(n, np.int32), lengths)


def _rare_pairs(keys: DataFrame, s: Fraction) -> DataFrame:
    """``a, b, shared``: sets that share rare keys and how many; with ``b`` null, a set's frequent keys.  Copies
    of a set in several tasks can raise that number, which only leaves more sets to the later steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if not columns:
            return
        key, held, n = (np.concatenate(c) for c in zip(*columns, strict=True))
        counted = n < 0
        yield frequent(held[counted], -n[counted].astype(np.int64))
        key, held, n = key[~counted], held[~counted], n[~counted]
        if not len(key):
            return
        order = np.lexsort((held, key))
        key, held, n = key[order], held[order], n[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (held[1:] != held[:-1])]
        key, held, n = key[new], held[new], n[new]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.repeat(np.diff(np.r_[starts, len(key)]), np.diff(np.r_[starts, len(key)]))
        found = []
        for apart in range(1, FREQUENT):
            at = np.flatnonzero((key[apart:] == key[:-apart]) & (size[apart:] < FREQUENT))
            x, y = n[at].astype(np.int64), n[at + apart].astype(np.int64)
            at = at[np.minimum(x, y) * s.denominator >= np.maximum(x, y) * s.numerator]
            found.append(np.stack([held[at], held[at + apart]]))
        pairs, shared = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(shared)], ["a", "b", "shared"])
        yield frequent(*np.unique(held[size >= FREQUENT], return_counts=True))

    def frequent(held: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held), pa.nulls(len(held), pa.int64()), pa.array(times)], ["a", "b", "shared"])

    return keys.repartition("key").mapInArrow(run, "a long, b long, shared long").groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _verified(pairs: DataFrame, sets: DataFrame, s: Fraction) -> DataFrame:
    """The pairs whose sets have the similarity, by their exact intersection.  Sketches rule out most other
    pairs first, so that only few are joined with their whole sets."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_differing(x, y) * (s.denominator + s.numerator) <= n * (s.denominator - s.numerator)
                    for x, y, n in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(both * s.denominator >= (len(x) + len(y) - both) * s.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    x, y = (sets.select(*(F.col(c).alias(f"{c}_{k}") for c in ("n", "sketch", "hashes")), F.col("set_key").alias(k)) for k in "ab")
    near = F.least("n_a", "n_b") * s.denominator >= F.greatest("n_a", "n_b") * s.numerator
    left = pairs.join(x.drop("hashes_a"), "a").join(y.drop("hashes_b"), "b").filter(near).select(
        "a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("n")).mapInArrow(possible, "a long, b long")
    return left.join(x, "a").join(y, "b").select("a", "b", "hashes_a", "hashes_b").mapInArrow(run, "a long, b long")


def _sketched(sets: DataFrame) -> DataFrame:
    """``set_key, n, hashes`` with the sketch of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_sketch(np.frombuffer(h.as_buffer(), np.uint64)) for h in batch.column(2)]
            yield batch.append_column("sketch", pa.array(found, pa.binary()))

    return sets.mapInArrow(run, "set_key long, n long, hashes binary, sketch binary")


def _placed(combinations: DataFrame, component: DataFrame) -> DataFrame:
    """The combinations with the component that each text has so far."""
    return combinations.join(component.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))


def _all_pairs(combinations: DataFrame, s: Fraction) -> DataFrame:
    """``a, b``: all pairs of one combination that may be similar.  The smaller texts of a large one are dealt
    into blocks, and each block meets all of its texts."""
    blocks = combinations.groupBy("key").agg(F.ceil(F.count_if("small") / COMPARED).alias("blocks"), F.count("*").alias("held")).filter(
        "blocks > 0 and held > 1").drop("held")
    dealt = combinations.join(blocks, "key")
    x = dealt.filter("small").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks")).alias("x")
    y = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("y")
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.block") == F.col("y.block")) & (F.col("x.set_key") != F.col("y.set_key"))
                  & (F.col("x.n") <= F.col("y.n")) & (F.col("x.n") * s.denominator >= F.col("y.n") * s.numerator)).select(
        F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct()


def _by_single_keys(sets: DataFrame, nodes: DataFrame, s: Fraction, tables: SharedTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``nodes`` with the number of their ``single`` keys that are rare among ``sets``; the pairs that share
    rare keys and may be similar; and the nodes with too few rare keys to meet every partner in that way."""
    shared = tables.keep(_rare_pairs(_single_keys(sets), s))
    often = shared.filter("b is null").select(F.col("a").alias("set_key"), F.col("shared").alias("often"))
    nodes = tables.keep(nodes.join(often, "set_key", "left").withColumn(
        "rare", F.greatest(F.lit(0), F.col("single") - F.coalesce("often", F.lit(0)))).drop("single", "often"))
    lacking = F.col("n") - F.ceil(F.col("n") * s.numerator / s.denominator)
    poor = nodes.filter((F.col("n") > 1) & (F.col("rare") <= lacking)).select(
        "set_key", "n", "rare", (F.col("rare") * (s.numerator + s.denominator) <= F.col("n") * (s.denominator - s.numerator)).alias("small"))

    # A pair lacks at most (1 - s) / (1 + s) of both sizes; more rare keys on one side only rule it out.
    a, b = (nodes.select(F.col("set_key").alias(x), F.col("n").alias(f"n_{x}"), F.col("rare").alias(f"rare_{x}")) for x in "ab")
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * s.numerator / (s.numerator + s.denominator))
    candidates = tables.keep(shared.filter("b is not null").join(a, "a").join(b, "b").filter(
        (F.col("rare_a") - F.col("shared") <= F.col("n_a") - overlap)
        & (F.col("rare_b") - F.col("shared") <= F.col("n_b") - overlap)).select("a", "b"))
    tables.drop(shared)
    return nodes, candidates, poor


def _components(links: DataFrame, combinations: DataFrame, known: DataFrame, s: Fraction, tables: SharedTables) -> DataFrame:
    """The components of ``links`` and of the links within combinations, without comparing all pairs of these."""
    component, total, rounds = connected_components(links, tables), links.count(), 0
    while True:  # each text of a key against one other, until that links hardly any more
        rounds += 1
        placed = _placed(combinations, component)
        pivot = placed.groupBy("key").agg(
            F.min(F.struct(~F.col("small"), F.xxhash64("set_key", F.lit(rounds)), "set_key", "component")).alias("pivot"),
            F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high and not pivot.col1").select(
            "key", F.col("pivot.set_key").alias("a"), F.col("pivot.component").alias("of_a"))
        found = tables.keep(_verified(placed.join(pivot, "key").filter("component != of_a").select("a", F.col("set_key").alias("b")).distinct(), known, s))
        new = found.count()
        if new:
            links, total = links.union(found), total + new
            component = connected_components(links, tables)
        if new * 50 <= total:
            break
    placed = _placed(combinations, component)
    apart = placed.join(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bool_or("small").alias("any"))
                        .filter("low < high and any").select("key"), "key")
    apart = tables.keep(apart.withColumn("common", (F.col("n") - F.col("rare")) * (s.numerator + s.denominator)))
    # Most pairs meet in many keys; where their least keys show that, they are paired in the least of these only.
    least = apart.groupBy("set_key").agg(F.slice(F.sort_array(F.collect_list("key")), 1, LEAST_KEYS).alias("least"))
    apart = apart.join(least, "set_key")
    x, y = apart.filter("small").alias("x"), apart.alias("y")
    # Pairs that share a rare key were compared before, so the others have none of their rare keys in common.
    overlap = (F.col("x.n") + F.col("y.n")) * s.numerator
    across = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.n") <= F.col("y.n"))
                    & (F.col("x.n") * s.denominator >= F.col("y.n") * s.numerator)
                    & (F.col("x.common") >= overlap) & (F.col("y.common") >= overlap)
                    & F.coalesce(F.array_min(F.array_intersect("x.least", "y.least")) == F.col("x.key"), F.lit(True))).select(
        F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct()
    late = tables.keep(_verified(across, known, s))
    if not late.isEmpty():
        component = connected_components(links.union(late), tables)
    return component


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                 similarity: Fraction = Fraction(4, 5), count_links: bool = True) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    Two documents link when the Jaccard similarity of their sets of ``size`` words is at least
    ``similarity``; ``component_id`` is the smallest id reachable by links.  Documents with equal
    sets are one node; ``n_links`` counts all links of that node to other sets.  Null and
    empty texts have no n-grams and link with nothing, repeated rows link with each other, and a
    null id is never a component's id unless all of its documents have none.
    """
    s, tables = similarity, SharedTables(docs.sparkSession)
    sets = tables.keep(_with_sets(docs, id_col, text_col, size, whole=False))
    distinct = sets.filter("n > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first(F.octet_length("hashes") / 8).cast("long").alias("single"))
    nodes, candidates, poor = _by_single_keys(sets.filter("n > 0"), distinct, s, tables)
    wanted = poor.select("set_key").union(candidates.select("a")).union(candidates.select("b")).distinct()
    ids = nodes.join(wanted, "set_key", "left_semi").select(F.col("id").alias(id_col))
    known = tables.keep(_sketched(_with_sets(semi_join(docs.select(id_col, text_col), ids, id_col), id_col, text_col, size, whole=True)
                        .join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"]).select("set_key", "n", "hashes")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, ngrams in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys = _combination_keys(np.frombuffer(ngrams.as_buffer(), np.uint64), s).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), node))], ["key", "set_key"])

    # Among the sets that are left, more n-grams are rare, and now all of them can be single keys.
    _, further, poor = _by_single_keys(known.join(poor, "set_key", "left_semi"), poor.select("set_key", "n", F.col("n").alias("single")), s, tables)
    combinations = tables.keep(known.join(poor, "set_key", "left_semi").select("set_key", "hashes").mapInArrow(keyed, "key long, set_key long")
                               .join(poor, "set_key"))
    links = tables.keep(_verified(candidates.union(further).distinct(), known, s))
    if count_links:
        links = tables.keep(links.union(_verified(_all_pairs(combinations, s), known, s)).distinct())
        component = connected_components(links, tables)
    else:
        component = _components(links, combinations, known, s, tables)

    degree = links.select("a").union(links.select(F.col("b").alias("a"))).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_links"))
    node = nodes.select("set_key", "id").join(component.join(degree, "node", "left").withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "id", F.coalesce("component", "set_key").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    least_id = node.groupBy("component").agg(F.min("id").alias("component_id"))
    found = node.join(least_id, "component").select("set_key", "component_id", "n_links")
    tables.drop(candidates, further, known, combinations)
    return sets.drop("hashes").join(found, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")] if count_links else []))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns as they are, with one document of each group that ``link_similar`` finds: the one
    with the smallest id.  Documents without words stay, as do rows without an id."""
    found = link_similar(docs.filter(F.col(id_col).isNotNull()), id_col, text_col, count_links=False)
    found = SharedTables(docs.sparkSession).keep(found)
    kept = semi_join(docs, found.filter(F.col("component_id") == F.col(id_col)), id_col)
    if found.groupBy(id_col).count().filter("count > 1").isEmpty():
        return kept.unionByName(docs.filter(F.col(id_col).isNull()))
    return kept.dropDuplicates([id_col, text_col]).unionByName(docs.filter(F.col(id_col).isNull()))
