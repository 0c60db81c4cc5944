"""Mix sources to target weights, word by word.

Every source gets a target share of all words. The words are then allocated by
the Sainte-Lague method: they go to the highest quotients target / (2k + 1), so
sources of a few words get theirs too. Each source's words are allocated the same
way to its shards, so every shard has an integer quota and is selected from on its
own: its documents, in seeded order, form a row of words from which the quota is
taken from the front, starting over when the shard is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.llm.storage import stored, stored_with_row_key
from snapline.operators.joins import bounded_broadcast

SHARD_WORDS = 500_000
# So many row keys with their copies (16 bytes each) may be broadcast.
BROADCAST_IDS = 4_000_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``source``, ``source_size``, one row per source.

    The sources in code-point order, null last, weigh ``weights``, repeating.
    Their targets add up to all words; none exceeds ``max_repeats`` times its
    source's size, and what is cut off there is shared among the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sources.withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = numbered.withColumn("weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # Words per weight if exactly the sources before this one had reached their
    # limit. It is largest at the right split, where it is the common level.
    rising = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_no", "source_size", "target")
    )


def apportion(parties: DataFrame, group: str, party: str, votes: str, seats: str) -> DataFrame:
    """Sainte-Lague allocation: add ``quota`` to one row per ``group`` and ``party``.

    Each group's ``seats`` go to the highest quotients votes / (2k + 1); ties go
    to the smaller ``party``. Seats that are certain are computed at once; only
    about three quotients a party have to be ranked for the rest.
    """
    whole = Window.partitionBy(group)
    sized = parties.withColumn("__n", F.count("*").over(whole)).withColumn("__all", F.sum(votes).over(whole))
    share = F.when(F.col("__all") > 0, F.col(votes) / F.col("__all")).otherwise(F.lit(0.0))
    sized = sized.withColumn("__share", share)
    sure = F.floor(F.col("__share") * F.greatest(F.col(seats) - F.col("__n") / 2, F.lit(0.0)) + F.lit(0.5))
    sized = sized.withColumn("__sure", F.when(F.col("__share") > 0, sure).otherwise(F.lit(0)).cast("long"))
    sized = sized.withColumn("__left", F.col(seats) - F.sum("__sure").over(whole))
    last = F.col("__sure") + F.ceil(F.col("__share") * F.col("__n")) + 1
    ranked = sized.where("__share > 0").withColumn("__k", F.explode(F.sequence(F.col("__sure"), last)))
    highest = whole.orderBy((F.col("__share") / (2 * F.col("__k") + 1)).desc(), party)
    won = ranked.withColumn("__rank", F.row_number().over(highest)).where(F.col("__rank") <= F.col("__left"))
    won = won.groupBy(group, party).agg(F.count("*").alias("__won"))
    quota = F.col("__sure") + F.coalesce("__won", F.lit(0))
    return sized.join(won, [group, party], "left").withColumn("quota", quota).select(*parties.columns, "quota")


def mix_sources(docs: DataFrame, weights: tuple[int, ...], max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    A document's ``size`` is its number of words (null text: 0). Returns
    ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken``
    (words, repeats counted) and ``copies`` (the nearest number of whole copies,
    for users who keep documents whole). A null source is a source of its own.
    The result depends only on the rows and the seed. Repeated rows are taken
    one by one; other columns are not read; an empty table gives an empty result.
    """
    return _mixed_rows(docs, ["doc_id"], weights, max_repeats, seed)


def _mixed_rows(docs: DataFrame, names: list[str], weights: tuple[int, ...], max_repeats: int, seed: int) -> DataFrame:
    """``mix_sources`` with the columns ``names`` of ``docs`` in place of ``doc_id``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    columns = dict.fromkeys(["doc_id", *names])
    sizes = stored(docs.select(*columns, "source", size.alias("size"), F.xxhash64("text").alias("content")), "sizes")

    def drawn(number: int) -> Column:
        """A seeded hash of the document; those without an id are drawn by their text."""
        return F.when(F.col("doc_id").isNull(), F.xxhash64("content", F.lit(number))).otherwise(F.xxhash64("doc_id", F.lit(number)))

    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    sources = sources.withColumn("all", F.lit(0)).withColumn("words", F.sum("source_size").over(Window.partitionBy("all")))
    sources = stored(apportion(sources, "all", "source_no", "target", "words"), "sources")

    known = sources.select(F.col("source").alias("name"), "source_no", "source_size", "target", F.col("quota").alias("source_quota"))
    n_shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    placed = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", F.pmod(drawn(seed), n_shards))
    shards = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    quotas = apportion(shards, "source_no", "shard", "shard_size", "source_quota").select("source_no", "shard", "shard_size", "quota")

    order = Window.partitionBy("source_no", "shard").orderBy(drawn(seed + 1), "doc_id", "size", "content")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    words = F.least(F.col("quota"), F.col("shard_size") * max_repeats)
    rest = F.when(F.col("shard_size") > 0, F.col("words") % F.greatest("shard_size", F.lit(1))).otherwise(F.lit(0))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.greatest("shard_size", F.lit(1)))).otherwise(F.lit(0))
    mixed = placed.join(quotas, ["source_no", "shard"]).withColumn("start", start).withColumn("words", words).withColumn("rest", rest).withColumn("passes", passes)
    partly = F.greatest(F.least("size", F.col("rest") - F.col("start")), F.lit(0))
    return mixed.select(
        *names,
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + partly).cast("long").alias("taken"),
        (F.col("passes") + (F.col("start") + F.col("size") / 2 < F.col("rest")).cast("int")).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...], max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """``docs``, all columns, with every document as often as the mix takes it.

    Documents stay whole, so each is repeated by its nearest number of copies,
    which may be 0. Every row is repeated on its own, also when its ``doc_id`` is
    null or shared with others.
    """
    rows = stored_with_row_key(docs, "__row", "rows-to-mix")
    copies = _mixed_rows(rows, ["__row"], weights, max_repeats, seed).select("__row", F.col("copies").alias("__copies")).where("__copies > 0")
    copies = stored(copies, "copies-to-take")
    repeated = rows.join(bounded_broadcast(copies, BROADCAST_IDS), "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select(docs.columns)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of all documents whose sources weigh 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), (5, 2, 1))
