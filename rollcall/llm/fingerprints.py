"""Document fingerprints as Merkle trees over sections and paragraphs.

Blank lines part sections, line breaks part paragraphs.  A fingerprint starts with the root's digest,
which is equal for equal texts only; the digests of the paragraphs follow, with short marks for the
pieces of each, so that two fingerprints show where their texts differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SECTION, _PARAGRAPH = re.compile(rb"(?<=\n)(?=\n)"), re.compile(rb"(?<=\n)(?=[^\n])")
_PIECE = re.compile(rb"(?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]*){1,4}")
#: Documents that are handled together.
GROUP = 2000


def fingerprint(text: str) -> str:
    """``root:section;section``, a section being ``paragraph,paragraph`` and a paragraph its digest and marks."""
    sections, above = [], blake2b(digest_size=16)
    for section in _SECTION.split(text.encode()):
        paragraphs, node = [], blake2b(digest_size=16)
        for paragraph in _PARAGRAPH.split(section):
            leaf = blake2b(paragraph, digest_size=16)
            node.update(leaf.digest())
            paragraphs.append(leaf.hexdigest()[:8] + "".join(["%06x" % (crc32(piece.rstrip()) & 0xFFFFFF) for piece in _PIECE.findall(paragraph)]))
        above.update(node.digest())
        sections.append(",".join(paragraphs))
    return above.hexdigest() + ":" + ";".join(sections)


def likeness(one: str, two: str) -> float:
    """The share of marks that two fingerprints have in common, 1 for equal roots.  Equal paragraphs
    are matched by their digests; only the marks of differing ones are compared."""
    if one[:32] == two[:32]:
        return 1.0
    own, other = (Counter(re.split("[,;]", f[33:])) for f in (one, two))
    size = sum((len(p) - 8) // 6 * n for c in (own, other) for p, n in c.items())
    same = sum((len(p) - 8) // 6 * n for p, n in (own & other).items())
    own, other = (Counter(p[k:k + 6] for p in c.elements() for k in range(8, len(p), 6)) for c in (own - other, other - own))
    return 2 * (same + sum((own & other).values())) / size if size else 0.0


def _with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) dealt into groups of successive ids; each group also gets the first row of the next."""
    n = docs.count()
    groups = max(1, n // GROUP)
    bounds = docs.agg(F.percentile_approx("id", [k / groups for k in range(1, groups)], 100 * groups)).first()[0] if groups > 1 and n else []
    bounds = np.unique(np.array(bounds or [], dtype=np.int64))
    low = np.iinfo(np.int64).min

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(low).to_numpy()
            group = np.searchsorted(bounds, ids, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(group), *batch.columns], ["group", *batch.schema.names])

    kept = "group long, id long, text string"
    heads = docs.select("id").mapInArrow(dealt, "group long, id long").groupBy("group").agg(F.min(F.coalesce("id", F.lit(low))).alias("id")).orderBy("group").collect()
    before = {row.id: heads[k - 1].group for k, row in enumerate(heads)}

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in dealt(batches):
            own = pa.array(np.zeros(batch.num_rows, bool))
            yield pa.RecordBatch.from_arrays([*batch.columns, own], ["group", "id", "text", "next"])
            at = [k for k, i in enumerate(batch.column(1).fill_null(low).to_pylist()) if i in before]
            if at:
                group = pa.array([before[i] for i in batch.column(1).take(pa.array(at)).fill_null(low).to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([group, batch.column(1).take(pa.array(at)), batch.column(2).take(pa.array(at)), pa.array([True] * len(at))],
                                                 ["group", "id", "text", "next"])

    return docs.mapInArrow(shared, kept + ", next boolean")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited ones, to see how likeness follows edits.

    In the edited text the last half is replaced by as many characters from the start of the next
    document, in ascending order of ids (whole numbers); the first follows the last.  Null texts are
    empty, rows of one id are ordered by their texts, and a null id comes first.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("next", "id", "text")), strict=True), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
        own = sum(not r[0] for r in rows)
        found, here = [], fingerprint(rows[0][2])
        for k in range(own):
            text, after = rows[k][2], rows[k + 1][2]
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            following, changed = fingerprint(after), fingerprint(edited)
            found.append((rows[k][1], len(text), sha256(edited.encode()).hexdigest(), here, changed, likeness(here, changed), likeness(here, following)))
            here = following
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(fields, zip(*found, strict=True) if found else [[]] * len(fields), strict=True)})

    fields = [("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
              ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return _with_next(rows).groupBy("group").applyInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ).withColumnRenamed("id", id_col)
