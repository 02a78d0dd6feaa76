"""Credentials in texts, told from widely copied examples by how many owners hold the same value.

Everything here is DataFrame expressions.  Positions come from the text between matches: a match
starts where all earlier matches and gaps end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SharedTables

#: Kind, pattern, the group that holds the value, and the characters that it has at least.
BASE_KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Strings that are only taken for credentials while few owners have them: letters of both cases and digits mixed.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}"
#: Owners from which a value counts as a copied example.
SHARED_BY = 3
_SPAN = "array<struct<start:long,order:int,kind:string,end:long,value:string>>"


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose value has ``least`` characters, with code point positions."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.coalesce(F.char_length(piece["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.cast("long").alias("at"), F.when(F.char_length(piece["value"]) >= least, F.concat(state["found"], F.array(span).cast(_SPAN)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda state: state["found"])).otherwise(F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _row_key(identity: Column, text: Column, owner: Column) -> Column:
    return F.xxhash64(identity, F.coalesce(text.cast("string"), F.lit("")), F.coalesce(owner.cast("string"), F.lit("")))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: its id, ``row`` (a hash of its id, text and owner), ``base`` and
    ``added`` spans and ``n_copied``.

    Base spans are all matches of ``BASE_KINDS``.  Mixed strings outside of them are added when fewer
    than ``SHARED_BY`` owners hold the same string anywhere in ``docs``; ``n_copied`` counts the base
    spans whose value at least that many owners hold.  A null text has no spans; rows without an owner
    count as one owner.  Repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = F.concat(*(_spans(F.col("text"), kind, k, *rest) for k, (kind, *rest) in enumerate(BASE_KINDS)))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
    rows = SharedTables(docs.sparkSession).keep(rows.select(
        "id", "owner", _row_key(F.col("id"), F.col("text"), F.col("owner")).alias("row"), base.alias("base"), _spans(F.col("text"), "mixed", 3, MIXED, 0, 20).alias("mixed")))
    outside = F.filter("mixed", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    rows = rows.withColumn("mixed", outside)
    spans = rows.filter("size(base) + size(mixed) > 0").dropDuplicates(["row"]).select("row", "owner", F.explode(F.concat("base", "mixed")).alias("span")).select(
        "row", "owner", "span", F.xxhash64("span.value").alias("value"))
    # Owners are counted per value before anything is joined; only copied values go back to their rows.
    copied = spans.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners")).filter(F.col("owners") >= SHARED_BY)
    marked = spans.join(copied.select("value"), "value", "left_semi").groupBy("row").agg(F.collect_set("span").alias("copied"))
    none = F.array().cast(_SPAN)
    return rows.join(marked, "row", "left").select(
        F.col("id").alias(id_col), "row", "base", F.array_except("mixed", F.coalesce("copied", none)).alias("added"),
        F.size(F.array_intersect("base", F.coalesce("copied", none))).cast("long").alias("n_copied"))


def span_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The spans of ``scan_secrets`` as counts per kind, a digest of the base spans and one list."""
    kinds = F.transform("base", lambda s: s["kind"])
    count = [F.size(F.array_remove(F.transform(kinds, lambda k: k == kind), F.lit(False))).cast("long").alias(f"n_{kind}") for kind, *_ in BASE_KINDS]
    return found.select(id_col, *count, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"), "n_copied")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span that ``scan_secrets`` finds replaced by ``mask``; overlapping spans become one.
    All rows and columns stay; null texts stay null."""
    found = scan_secrets(docs, id_col, text_col, owner_col).select(F.col("row").alias("_row"), F.array_sort(F.concat("base", "added")).alias("_spans"))
    found = found.filter("size(_spans) > 0").dropDuplicates(["_row"])
    text, spans = docs[text_col], found["_spans"]
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, state, lambda s, x: F.when(x["start"] < s["at"], F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out"))).otherwise(
        F.struct(x["end"].alias("at"), F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(mask)).alias("out"))),
        lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return docs.join(found, _row_key(docs[id_col], docs[text_col], docs[owner_col]) == found["_row"], "left").select(
        *(F.when(spans.isNull(), text).otherwise(masked).alias(c) if c == text_col else docs[c] for c in docs.columns))
