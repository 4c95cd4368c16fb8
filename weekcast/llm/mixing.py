"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source's documents are dealt into shards, and each shard is a stream of
documents in seeded order, cut into blocks of equal token counts.  The mix has a
fixed total of blocks.  They go to the sources with the highest quotients
``claim / (2k + 1)``, where the claim follows from the target and k is the number of
blocks won so far; each source's blocks then go to its shards in the same way.  The
quotas are integers that add up to the total.  Whole passes over a shard come first;
the rest of the quota is a run of blocks from a seeded start, so at most two
documents of a shard are taken in part.

Defined results: a null text has size 0 and is taken 0 times; a null source is a
source of its own, last in order; rows that repeat a doc_id are mixed as separate
documents; without any words all targets are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.rows import SPACE, WORD, documents, stored, text_or_empty

WEIGHTS = (5.0, 2.0, 1.0)
SHARD_WORDS = 1_000_000
SHARD_ROWS = 100_000
BLOCK_WORDS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Per source: source_size, documents and the target number of words.

    Sources in code-point order get the ``weights`` in turn and share ``share``
    times all words by weight.  A target stops at ``most`` times its source's
    size and the excess goes to the others by weight.  That is one water level
    for all: ordered by the level at which they fill up, the sources before the
    level are full and the others hold weight times the level.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
        .withColumn("room", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("room") / F.col("weight"))
        .withColumn("level", left / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", "documents",
                F.least("room", F.col("weight") * F.coalesce("level", "full_at")).alias("target"))
    )


def apportion(parties: DataFrame, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``quota``: the blocks that each party wins by highest quotients.

    ``parties`` holds a ``claim`` (double), the ``most`` blocks that a party may win, and
    ``total``, the blocks to give to all parties of the group ``within``; the claims add
    up to about the total.  Ties go to the first in ``order``.

    With n parties, the divisor at which the quotas meet the total differs from 1 by
    at most n / (2 total).  So all blocks but about three a party are certain, and only
    the quotients of those are ranked.
    """
    group = Window.partitionBy(*within)
    slack = F.count("*").over(group) / (2 * F.greatest(F.col("total"), F.lit(1)))
    bounds = (
        parties.withColumn("slack", slack)
        .withColumn("sure", F.greatest(F.floor(F.col("claim") * (1 - F.col("slack")) - 0.5), F.lit(0)))
        .withColumn("sure", F.least("sure", "most"))
        .withColumn("open", F.least(F.floor(F.col("claim") * (1 + F.col("slack")) + 0.5) + 1, F.col("most")))
        .withColumn("left", F.col("total") - F.sum("sure").over(group))
    )
    ranked = Window.partitionBy(*within).orderBy(F.desc("quotient"), *order, "k")
    tries = F.when((F.col("claim") > 0) & (F.col("open") > F.col("sure")), F.sequence("sure", F.col("open") - 1))
    return (
        bounds.withColumn("k", F.explode_outer(tries))
        .withColumn("quotient", F.col("claim") / (2 * F.col("k") + 1))
        .withColumn("won", F.col("k").isNotNull() & (F.row_number().over(ranked) <= F.col("left")))
        .groupBy(*dict.fromkeys([*within, *order])).agg(
            (F.first("sure") + F.count_if("won")).alias("quota"))
    )


def block_quotas(shards: DataFrame, most: float) -> DataFrame:
    """``number, shard, quota`` from shards with ``number`` (of the source), ``blocks``, ``target`` and ``source_size``."""
    sources = shards.groupBy("number").agg(
        F.sum("blocks").alias("blocks"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    # A source can't be repeated more often than the mix allows, however the rounding falls.
    claims = sources.select(
        "number", "blocks", F.lit(0).alias("mix"), F.floor(F.col("blocks") * F.lit(float(most))).alias("most"),
        F.when(F.col("source_size") > 0, F.col("blocks") * (F.col("target") / F.col("source_size"))).otherwise(0.0).alias("claim"))
    claims = claims.withColumn("total", F.floor(F.sum("claim").over(Window.partitionBy("mix")) + 0.5))
    won = apportion(claims, ["mix"], ["number"]).select("number", F.col("quota").alias("total"))
    per_shard = shards.select("number", "shard", F.col("blocks").alias("own")).join(
        won.join(sources.select("number", "blocks"), "number"), "number")
    return apportion(per_shard.select(
        "number", "shard", "total", F.floor(F.col("own") * F.lit(float(most))).alias("most"),
        (F.col("total") * F.col("own") / F.col("blocks")).alias("claim")), ["number"], ["number", "shard"])


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken."""
    # Turning words into single characters counts them without building an array of them.
    count = F.char_length(F.regexp_replace(F.regexp_replace(text_or_empty(), WORD, "x"), SPACE + "+", ""))
    sizes = stored(docs.select("doc_id", "source", count.cast("long").alias("size")), "word-counts")
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of_source").withColumn(
        "number", F.row_number().over(Window.orderBy(F.col("of_source").asc_nulls_last())))
    shards = F.ceil(F.greatest(F.col("source_size") / SHARD_WORDS, F.col("documents") / SHARD_ROWS, F.lit(1)))
    dealt = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["of_source"]))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), shards))
        .select("doc_id", "size", "number", "shard", "source_size", "target")
    )
    blocks = F.ceil(F.greatest(F.sum("size"), F.lit(1)) / BLOCK_WORDS).alias("blocks")
    totals = stored(dealt.groupBy("number", "shard").agg(
        F.sum("size").alias("words"), blocks, F.first("target").alias("target"), F.first("source_size").alias("source_size")), "shards")
    quotas = totals.select("number", "shard", "words", "blocks").join(block_quotas(totals, most), ["number", "shard"])
    stream = Window.partitionBy("number", "shard").orderBy("place", "doc_id", "size")
    # A source may hold most rows: the running sums are dealt by shard.
    laid = dealt.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "end", F.sum("size").over(stream)).join(quotas, ["number", "shard"])

    def at(block: str) -> Column:
        return F.expr(f"({block}) * words div blocks")

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("end"), high) - F.greatest(F.col("end") - F.col("size"), low))

    return (
        laid.withColumn("passes", F.expr("quota div blocks"))
        .withColumn("first", F.pmod(F.xxhash64("number", "shard", F.lit(seed + 2)), F.col("blocks")))
        .withColumn("last", F.expr("first + quota % blocks"))
        .select("doc_id", "size", "source_size", "target",
                (F.col("passes") * F.col("size") + overlap(at("first"), at("least(last, blocks)"))
                 + overlap(F.lit(0), at("greatest(last - blocks, 0)"))).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document taken twice is there twice.

    A document taken in part is cut to its first words, joined by one space; its
    ``n_chars``, if there is such a column, follows.
    """
    names = docs.columns
    row, taken = "mixed_row", "mixed_taken"
    plan = mix(docs, **settings).groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    plan = plan.toDF("mixed_id", "mixed_size", taken).where(F.col(taken) > 0)
    both = docs.select(F.struct(*[docs[c] for c in names]).alias(row)).join(
        plan, F.col(f"{row}.doc_id").eqNullSafe(F.col("mixed_id")))
    parts = F.expr(f"transform(sequence(0, cast(({taken} - 1) div mixed_size as int)), "
                   f"i -> least(mixed_size, {taken} - i * mixed_size))")
    words = F.split(F.regexp_replace(F.col(f"{row}.text"), f"^{SPACE}+", ""), SPACE + "+")
    cut = F.col("part") < F.col("mixed_size")
    text = F.when(cut, F.array_join(F.slice(words, 1, F.col("part").cast("int")), " ")).otherwise(F.col(f"{row}.text"))
    new = {"text": text, "n_chars": F.when(cut, F.char_length(text).cast("long")).otherwise(F.col(f"{row}.n_chars"))
           if "n_chars" in names else None}
    out = both.withColumn("part", F.explode(parts))
    return out.select(*[(new[c] if c in new else F.col(row).getField(c)).alias(c) for c in names])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document under the default weights."""
    return mix(documents(spark, data_dir))
