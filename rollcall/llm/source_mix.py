"""Training mixes: every source of a corpus takes the share of words that its weight asks for, spread evenly
over output shards.

A source's documents are put in a random order and cut into blocks.  The mix draws its blocks in that
order, again from the start when a source is to be repeated.  A splitting tree deals the drawn blocks to the
shards: a node halves its shards and draws, from the multivariate hypergeometric distribution, how many
of its blocks of each source go left.  Shards get equally many blocks, mixed as if all blocks had been
shuffled, but only counts are handled.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.ids import assign_ids

from .tables import SharedTables

WORD = r"[^\x20\x09-\x0D]+"
#: A document's place in the order of its source is a number of 63 bits, looked at 9 at a time.
KEY_BITS, STEP_BITS = 63, 9
#: Splits after which the nodes of the tree are spread over tasks.
SPREAD_AT = 6


def _long(value: int | str) -> Column:
    return F.lit(value).cast("long")


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` behind ``_id``, ``_source``, ``_size`` (words) and ``_key`` (place in the random order)."""
    named = docs.select(F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("_source"),
                        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("_size"), F.struct("*").alias("_row"))
    return named.withColumn("_key", F.xxhash64(F.lit(seed), "_id", "_source", "_size").bitwiseAND(_long(2**KEY_BITS - 1)))


def source_targets(sizes: DataFrame, weight: str, most: int, tables: SharedTables) -> DataFrame:
    """``sizes`` (``source``, ``size``) with ``number`` (1, 2, ... by code point, null last) and ``target``.

    The targets share the sum of all sizes by ``weight``.  None exceeds
    ``most`` times its size; what is above is shared again among the others."""
    numbered = assign_ids(sizes, "number", [F.col("source").asc_nulls_last()], 0)
    weighed = tables.keep(numbered.withColumn("weight", F.coalesce(F.expr(weight).cast("double"), F.lit(0.0))))
    total, weights = weighed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    rest, full = total, 0
    while True:
        share = F.col("weight") * float(rest) / (weights or 1.0)
        above = share > F.col("size") * most
        now = weighed.agg(F.count_if(above).alias("n"), F.sum(F.when(above, F.col("size") * most)).alias("words"), F.sum(F.when(~above, F.col("weight"))).alias("weights")).first()
        if now.n == full:
            return weighed.select("source", "size", "number", F.when(above, (F.col("size") * most).cast("double")).otherwise(share).alias("target"))
        full, rest, weights = now.n, total - now.words, now.weights


def _last_drawn(rows: DataFrame, sources: DataFrame, tables: SharedTables) -> DataFrame:
    """Per source with a last, partial pass: ``cut``, the key of the document at which ``rest`` words are
    reached, and ``whole``, whether most of it lies within them.  Found digit by digit from sums per digit,
    so no source is sorted."""
    state = tables.keep(sources.filter("rest > 0").select("source", _long(0).alias("cut"), "rest"))
    for used in range(STEP_BITS, KEY_BITS + 1, STEP_BITS):
        known, now = F.shiftright("_key", KEY_BITS - used + STEP_BITS), F.shiftright("_key", KEY_BITS - used)
        inside = rows.join(state, F.col("_source").eqNullSafe(F.col("source")) & (known == F.col("cut")))
        sums = inside.groupBy("source", "rest", now.alias("cut")).agg(F.sum("_size").alias("words"), F.min("_key").alias("least"), F.max("_key").alias("greatest"))
        through = F.sum("words").over(Window.partitionBy("source").orderBy("cut"))  # at most 512 rows per source
        reached = sums.withColumn("through", through).filter((F.col("through") > F.col("rest")) & (F.col("through") - F.col("words") <= F.col("rest")))
        state = tables.keep(reached.select("source", "cut", (F.col("rest") - F.col("through") + F.col("words")).alias("rest"), "words", "least", "greatest"))
        if state.filter("least != greatest").isEmpty():
            break
    return state.select("source", F.col("least").alias("cut"), (2 * F.col("rest") >= F.col("words")).alias("whole"))


def _log_factorial(n: Column) -> Column:
    """Stirling's series at n + 9, where it is exact to double precision, and back."""
    x, product = n + 9.0, n + 1.0
    for k in range(2, 9):
        product = product * (n + float(k))
    return (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) - F.log(product)


def hypergeometric(population: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items are marked ones, for a ``uniform`` number from 0 to 1.

    The distribution is summed up from twelve standard deviations below the mean."""
    v = F.struct(*(c.cast("double").alias(n) for n, c in (("all", population), ("marked", marked), ("drawn", drawn), ("u", uniform))))

    def spread(v: Column) -> Column:
        mean = v["drawn"] * v["marked"] / v["all"]
        wide = 12 * F.sqrt(mean * (v["all"] - v["marked"]) * (v["all"] - v["drawn"]) / (v["all"] * F.greatest(v["all"] - 1, F.lit(1.0)))) + 12
        low = F.greatest(F.lit(0.0), v["drawn"] + v["marked"] - v["all"], F.floor(mean - wide).cast("double"))
        return F.struct(*(v[c].alias(c) for c in ("all", "marked", "drawn", "u")), low.alias("low"), F.least(v["drawn"], v["marked"], F.ceil(mean + wide).cast("double")).alias("high"))

    def count(v: Column) -> Column:
        others = v["all"] - v["marked"] - v["drawn"]
        parts = [v["marked"], v["all"] - v["marked"], v["drawn"], v["all"] - v["drawn"]], [v["low"], v["marked"] - v["low"], v["drawn"] - v["low"], others + v["low"], v["all"]]
        first = F.exp(sum(map(_log_factorial, parts[0]), F.lit(0.0)) - sum(map(_log_factorial, parts[1]), F.lit(0.0)))
        start = F.struct(first.alias("p"), F.lit(0.0).alias("below"), v["low"].alias("k"))

        def step(s: Column, k: Column) -> Column:
            below = s["below"] + s["p"]
            following = s["p"] * (v["marked"] - k) * (v["drawn"] - k) / ((k + 1.0) * (others + k + 1.0))
            return F.struct(following.alias("p"), below.alias("below"), F.when(below <= v["u"], k + 1.0).otherwise(s["k"]).alias("k"))

        values = F.sequence(v["low"].cast("long"), v["high"].cast("long"))
        return F.least(F.aggregate(values, start, step, lambda s: s["k"]), v["high"]).cast("long")

    return F.transform(F.transform(F.array(v), spread), count)[0]


_QUOTAS = "array<struct<number:long,blocks:long,first:long,n:long>>"


def deal_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deals the ``drawn`` blocks of each source (``number``, ``blocks``, ``drawn``) to ``shards`` shards:
    one row per shard and source, with the ``first`` of its ``n`` consecutive draws.

    A node holds one small entry per source that has blocks in it."""
    quota = F.struct("number", "blocks", _long(0).alias("first"), F.col("drawn").alias("n"))
    nodes = sources.filter("drawn > 0").agg(F.array_sort(F.collect_list(quota)).cast(_QUOTAS).alias("quotas"), F.sum("drawn").alias("total")).select(
        _long(0).alias("shard"), _long(shards).alias("shards"), F.coalesce("total", _long(0)).alias("total"), "quotas")
    for depth in range(ceil(log2(shards)) if shards > 1 else 0):
        half = F.expr("shards div 2")
        nodes = nodes.withColumn("half", half).withColumn("left", F.expr("total * half div shards"))
        start = F.struct(F.col("left").alias("draws"), F.col("total").alias("population"), F.array().cast("array<long>").alias("taken"))

        def step(s: Column, q: Column) -> Column:
            uniform = F.pmod(F.xxhash64(F.lit(seed), "shard", "shards", q["number"]), _long(2**52)) / F.lit(float(2**52))
            one = F.when(s["draws"] > 0, hypergeometric(s["population"], q["n"], s["draws"], uniform)).otherwise(_long(0))
            return F.transform(F.array(one), lambda x: F.struct((s["draws"] - x).alias("draws"), (s["population"] - q["n"]).alias("population"), F.concat(s["taken"], F.array(x)).alias("taken")))[0]

        nodes = nodes.withColumn("taken", F.aggregate("quotas", start, step, lambda s: s["taken"]))

        def side(first, n) -> Column:
            part = F.zip_with("quotas", "taken", lambda q, x: F.struct(q["number"].alias("number"), q["blocks"].alias("blocks"), first(q, x).alias("first"), n(q, x).alias("n")))
            return F.filter(part, lambda q: q["n"] > 0).cast(_QUOTAS).alias("quotas")

        left = F.struct("shard", F.col("half").alias("shards"), F.col("left").alias("total"), side(lambda q, x: q["first"], lambda q, x: x))
        right = F.struct((F.col("shard") + F.col("half")).alias("shard"), (F.col("shards") - F.col("half")).alias("shards"), (F.col("total") - F.col("left")).alias("total"),
                         side(lambda q, x: q["first"] + x, lambda q, x: q["n"] - x))
        nodes = nodes.select(F.explode(F.when(F.col("half") > 0, F.array(left, right)).otherwise(F.array(right))).alias("node")).select("node.*")
        if depth == SPREAD_AT:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", F.explode("quotas").alias("q")).select("shard", "q.*")


def mix_sources(docs: DataFrame, weight: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most: int = 3, shard_words: int = 2**24, block_words: int = 2**18, seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words, repeats counted), ``shards`` (the shard of each copy) and ``key`` (see ``write_mix``).

    ``weight`` is a SQL expression over ``source``, ``size`` and ``number`` (1, 2, ... by code point, null last).  A source is taken
    whole as often as its target allows, at most ``most`` times, then in part up to the document that
    reaches the target.  Null and empty texts have size 0; rows without a source form one source, the
    last.  Repeated rows get equal results.  The same rows and ``seed`` always give the same mix.
    """
    tables = SharedTables(docs.sparkSession)
    rows = tables.keep(_keyed(docs, id_col, text_col, source_col, seed).drop("_row"))
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("size"))
    targets = source_targets(sizes, weight, most, tables)
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(F.lit(0)).cast("long")
    sources = tables.keep(targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("size"))
                          .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("size") / block_words)).cast("long")))
    last = _last_drawn(rows, sources, tables).withColumnRenamed("source", "_last")
    block = lambda key: F.floor(F.col(key) / F.lit(float(2**KEY_BITS)) * F.col("blocks")).cast("long")
    drawn = F.col("passes") * F.col("blocks") + F.when(F.col("cut").isNull(), F.lit(0)).otherwise(F.least(block("cut"), F.col("blocks") - 1) + 1)
    sources = tables.keep(sources.join(last, F.col("source").eqNullSafe(F.col("_last")) & F.col("cut").isNotNull(), "left").drop("_last", "rest").withColumn("drawn", drawn))
    words = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    dealt = deal_blocks(sources, max(1, ceil(words / shard_words)), seed).withColumn("draw", F.explode(F.expr("sequence(first, first + n - 1)")))
    places = tables.keep(dealt.groupBy("number", (F.col("draw") % F.col("blocks")).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("draw", "shard")))["shard"].alias("places")))
    within = (F.col("_key") < F.col("cut")) | ((F.col("_key") == F.col("cut")) & F.col("whole"))
    placed = rows.join(sources, F.col("_source").eqNullSafe(F.col("source"))).withColumn("block", F.least(block("_key"), F.col("blocks") - 1)).withColumn(
        "copies", F.col("passes") + F.coalesce(within, F.lit(False)).cast("long"))
    return placed.join(places, ["number", "block"], "left").select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), F.col("size").alias("source_size"), "target", (F.col("copies") * F.col("_size")).alias("taken"),
        F.slice(F.coalesce("places", F.array().cast("array<long>")), F.lit(1), F.col("copies").cast("int")).alias("shards"), F.col("_key").alias("key"))


def write_mix(docs: DataFrame, mix: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1) -> None:
    """Writes the copies of ``docs`` that ``mix`` (of the same columns and ``seed``) takes, all columns
    included, as one Parquet folder per shard, each in random order."""
    name = "shard"
    while name in docs.columns:
        name = f"_{name}"
    taken = mix.filter(F.size("shards") > 0).select(F.col("key").alias("_taken"), "shards").dropDuplicates(["_taken"])
    copies = _keyed(docs, id_col, text_col, source_col, seed).join(taken, F.col("_key") == F.col("_taken")).select("_row", "_key", F.posexplode("shards").alias("_copy", "_shard"))
    shuffled = copies.withColumn("_order", F.xxhash64("_key", "_copy")).repartition("_shard").sortWithinPartitions("_shard", "_order")
    shuffled.select("_row.*", F.col("_shard").alias(name)).write.partitionBy(name).parquet(path)
