"""Mixing the sources of a corpus to target weights.

Words are dealt in equal blocks. The sources get their numbers of blocks by the highest quotients of target and odd divisors
(Sainte-Laguë), and so do, within a source, its shards: parts of about ``SHARD_WORDS`` words that a hash makes up. A shard
takes its blocks from its documents in a seeded order. Only tables of sources and of shards are ever ranked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.settled import settle

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 200_000
#: How often a source, and each of its documents, may be taken at most.
MOST_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(rows: DataFrame, group: list[str], votes: str, seats: str, order: list[str]) -> DataFrame:
    """Deal out the ``seats`` of each group by highest quotients ``votes / (2n - 1)``; adds the column dealt.

    The last quotient that gets a seat lies between two bounds that follow from the sums of a group. Seats above the upper one
    are safe, none is dealt below the lower one, and the quotients in between, about three a row at most, are ranked. Rows with
    equal quotients come in the given order. Groups without votes or seats deal nothing.
    """
    own = Window.partitionBy(*group)
    voters = F.count_if(F.col(votes) > 0).over(own)

    def seats_above(quotient_sum: Column) -> Column:
        share = F.coalesce(F.try_divide(F.col(votes) * quotient_sum, F.sum(votes).over(own)), F.lit(0))
        return F.floor((share.cast("double") + 1) / 2)

    # One seat less and one more, as room for rounding.
    sure = F.greatest(seats_above(F.greatest(2 * F.col(seats) - voters, F.lit(0))) - 1, F.lit(0))
    most = seats_above(2 * F.col(seats) + voters) + 1
    ranked = Window.partitionBy(*group).orderBy(F.desc("quotient"), *order)
    keys = rows.columns
    return (rows.withColumns({"sure": sure, "most": most}).withColumn("open", F.col(seats) - F.sum("sure").over(own))
            .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, "most")))
            .withColumn("quotient", F.col(votes) / (2 * F.col("seat") - 1))
            .withColumn("rank", F.row_number().over(ranked))
            .groupBy(*keys, "sure")
            .agg(F.count_if((F.col("rank") <= F.col("open")) & (F.col("quotient") > 0)).alias("added"))
            .select(*keys, (F.col("sure") + F.col("added")).cast("long").alias("dealt")))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add to ``sources`` (source, source_size, weight) the column target: how many words of each the mix should hold.

    The words of all sources are shared by weight. A source stops at ``MOST_REPEATS`` times its size, and the others share
    what is left: sources are taken in the order in which a rising level reaches their limits, and the level settles where
    the next one isn't reached.
    """
    every = Window.partitionBy()
    limit = F.col("source_size") * MOST_REPEATS
    rising = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(limit / F.col("weight") >= F.col("level"), F.struct(limit / F.col("weight"), "level"))).over(every)["level"])
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight"))).drop("level"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, cycle: tuple[int, ...] = (1,)) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    ``docs`` has source and size, the document's words; every other column passes through. ``weights`` (source, weight) gives
    each source its share; without it, the sources in code-point order, null last, take the weights in ``cycle`` by turns.
    Adds source_size, target and taken. A document is taken whole, more than once where its source is short; the last block
    of a shard may end inside a document. Each row of a repeated document counts for itself. Sources without words and
    documents without words take nothing.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
        sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), turn + 1))
    else:
        sources = sources.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = source_targets(sources).withColumn("blocks", F.round(F.sum("source_size").over(Window.partitionBy()) / BLOCK_WORDS))
    words = F.col("dealt") * BLOCK_WORDS
    rounds = F.least(F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0)), F.lit(MOST_REPEATS)).cast("long")
    sources = settle(
        apportion(sources, [], "target", "blocks", ["source"]).withColumn("rounds", rounds)
        .withColumn("rest", F.when(F.col("rounds") < MOST_REPEATS, F.col("dealt") - F.col("rounds") * F.col("source_size") / BLOCK_WORDS).otherwise(0))
        .select(F.col("source").alias("of"), "source_size", "target", "rounds", F.round("rest").cast("long").alias("rest"),
                F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1)).alias("shards")), "sources")

    drawn = F.xxhash64(F.lit(SEED), "doc_id", "size", "source")
    dealt = (docs.join(sources, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("drawn", drawn).withColumn("shard", F.pmod(F.xxhash64("drawn"), "shards")))
    shards = dealt.groupBy("of", "shard", "rest").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["of"], "shard_size", "rest", ["shard"]).select(
        F.col("of").alias("shard_of"), F.col("shard").alias("shard_no"), (F.col("dealt") * BLOCK_WORDS).alias("quota"))
    shards = settle(shards, "shards")
    before = (Window.partitionBy("of", "shard").orderBy("drawn", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    taken = F.col("rounds") * F.col("size") + F.greatest(
        F.least(F.col("size"), F.col("quota") - F.coalesce(F.sum("size").over(before), F.lit(0))), F.lit(0))
    return (dealt.join(shards, F.col("of").eqNullSafe(F.col("shard_of")) & (F.col("shard") == F.col("shard_no")))
            .withColumn("taken", taken).select(*docs.columns, "source_size", "target", "taken"))


def repeated_texts(mixed: DataFrame) -> DataFrame:
    """The rows of a mix: each document as often as it is taken, always whole.

    Where a mix takes a part of a document, the last one of a shard, at least half of it counts as all and less as nothing.
    """
    copies = F.array_repeat(F.lit(0), F.round(F.col("taken") / F.col("size")).cast("int"))
    return mixed.where("taken > 0").select("*", F.explode(copies).alias("_copy")).drop("_copy")
