"""Mix documents of several sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corsia.llm.texts import SPACE, WORD, stored

#: Words in a block, slots in an output shard, and streams that a source's documents are dealt to.
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
STREAMS = 1024


def permuted(index: Column, size: Column, key: Column, rounds: int = 12) -> Column:
    """A keyed pseudorandom permutation of 0..size-1, for any size, computed per row.

    In each round an index may swap places with a keyed partner; both look at the larger of
    the two to decide, so the round is its own inverse and no two rows collide.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), size) - x, size)
        toss = F.xxhash64(key, r, F.greatest(x, partner), F.lit("toss")).bitwiseAND(F.lit(1))
        return F.when(toss == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def source_targets(sizes: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: number, source, source_size, target.

    Sources in code-point order (null last) take the weights in turn and share ``share`` times
    all words by them.  No target exceeds ``most`` times its source's size; the excess goes to
    the others by weight.  That is one level common to all sources, found by running sums over
    the table of sources, which has one row each.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    total = total.withColumn("number", F.row_number().over(by_name).cast("long"))
    total = (total.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int")))
             .withColumn("bound", most * F.col("source_size")))
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), "number")
    before, after = by_bound.rowsBetween(Window.unboundedPreceding, -1), by_bound.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    total = total.withColumn("level", (share * F.sum("source_size").over(everywhere)
                                       - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    free = F.when(F.col("bound") > F.col("level") * F.col("weight"), F.struct(F.col("bound") / F.col("weight"), "number", "level"))
    level = F.min(free).over(everywhere)["level"]
    return total.select("number", "source", "source_size",
                        F.least("bound", F.coalesce(level * F.col("weight"), "bound")).alias("target"))


def mix(docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 42,
        block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, text, source) that takes each source's target of words.

    Each source's words form a stream cut into blocks of ``block_words``.  The slots of the
    output are dealt to sources by a permutation of all slots: every shard's counts are a
    multinomial draw, given that the totals meet the targets.  A source's slots run through a
    pseudorandom permutation of its blocks, a new one for each pass, and find their blocks by
    a join on the block's index.

    Returns (sizes, pieces).  sizes: doc_id, size, source, source_size, target.  pieces, what the
    mix holds: shard, slot, doc_id, pass, first_word (from 0), n_words.  Null texts have no words
    and are never taken; a null source is a source.  The same rows and seed give the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "mix_sizes")
    sources = source_targets(sizes, weights, share, most)
    blocks = F.ceil(F.col("source_size") / block_words)
    whole = F.floor(F.col("target") / F.col("source_size") + 1e-9)
    rest = F.round((F.col("target") / F.col("source_size") - whole) * blocks)
    sources = sources.withColumn("blocks", blocks).withColumn("slots", F.when(F.col("source_size") > 0, whole * blocks + F.greatest(rest, F.lit(0))).otherwise(0).cast("long"))
    running = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sources = stored(sources.withColumn("first_slot", F.coalesce(F.sum("slots").over(running), F.lit(0)))
                     .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())), "mix_sources")
    sizes = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
             .select("doc_id", "size", sources["source"], "number", "source_size", "target"))

    placed = sizes.where("size > 0").select("doc_id", "size", "number", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STREAMS)).alias("stream"))
    offsets = placed.groupBy("number", "stream").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("number").orderBy("stream").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("number", "stream", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "stream").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (placed.withColumn("end", F.sum("size").over(inside)).join(offsets, ["number", "stream"])
              .select("doc_id", "number", (F.col("end") - F.col("size") + F.col("offset")).alias("start"), (F.col("end") + F.col("offset")).alias("end")))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    first = F.greatest("start", F.col("block") * block_words)
    pieces = placed.withColumn("block", block).select(
        "number", "block", "doc_id", (first - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("n_words"))

    drawn = sources.where("slots > 0").select("number", "blocks", "slots", "first_slot", "all_slots",
                                              F.explode(F.expr(f"sequence(0L, (slots - 1) div {SHARD_SLOTS})")).alias("chunk"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = drawn.repartition(tasks, "number", "chunk").withColumn(
        "nth", F.explode(F.expr(f"sequence(chunk * {SHARD_SLOTS}, least(slots, (chunk + 1) * {SHARD_SLOTS}) - 1)")))
    drawn = drawn.withColumn("pass", F.floor(F.col("nth") / F.col("blocks")))
    drawn = drawn.select(
        "number", "pass",
        permuted(F.pmod("nth", "blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "number", "pass")).alias("block"),
        permuted(F.col("first_slot") + F.col("nth"), F.col("all_slots"), F.lit(seed).cast("long")).alias("slot"))
    taken = drawn.join(pieces.hint("merge"), ["number", "block"]).select(
        F.floor(F.col("slot") / SHARD_SLOTS).alias("shard"), "slot", "doc_id", "pass", "first_word", "n_words")
    return sizes, taken


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``docs`` with text cut to what the mix takes of it; documents it does not take are gone.

    A document's pieces stand in reading order, one pass after the other, with
    a space where words are left out or a new pass begins.  Other columns stay.
    """
    order = F.array_sort(F.collect_list(F.struct("pass", "first_word", "n_words")))
    held = pieces.groupBy(F.col("doc_id").alias("_mixed_id")).agg(order.alias("_pieces"))
    words = F.regexp_extract_all("text", F.lit(f"(?:^{SPACE})?{WORD}(?:{SPACE})?"), F.lit(0))
    # Two references to _words keep Spark from moving the split into the loop, to be redone for every piece.
    def cut(p: Column, i: Column) -> Column:
        last = F.get("_pieces", i - 1)
        follows = (last["pass"] == p["pass"]) & (last["first_word"] + last["n_words"] == p["first_word"])
        part = F.slice("_words", (p["first_word"] + 1).cast("int"), F.least(p["n_words"], F.size("_words")).cast("int"))
        return F.concat(F.when((i == 0) | follows, "").otherwise(" "), F.array_join(part, ""))

    return (docs.join(held, docs["doc_id"] == held["_mixed_id"]).withColumn("_words", words)
            .withColumn("text", F.array_join(F.transform("_pieces", cut), "")).select(*docs.columns))
