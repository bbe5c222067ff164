"""Mixing sources to target weights.

Targets are in words.  A source may be read up to ``max_passes`` times: it
gives whole passes over all its documents, then a last part drawn in a fixed
random order until its target is reached.  Documents too long for what is left
are passed over; if that leaves too little, long ones are placed first.  What is drawn lies in equal blocks,
and a splitting tree deals every source's blocks to the output shards: each node
draws the left half's share of every source at once (a multivariate
hypergeometric draw), so all quotas hold exactly and shards are alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventsieve.llm.stored import small, stored

CELLS = 1 << 16
BLOCKS_PER_SHARD = 64

#: Unless told otherwise, a shard holds about this many words, with bounds on how many there are.
SHARD_WORDS = 4_000_000
FEWEST_SHARDS, MOST_SHARDS = 16, 4096


def count_words(text: str | Column) -> Column:
    """Runs of anything but space and the controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_name(source: str) -> Column:
    """A name for every source, null too."""
    return F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))


def _mark(text: str, source: str) -> Column:
    """Tells rows apart that have the same key, or none."""
    return F.xxhash64(_source_name(source), text)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_passes: int) -> DataFrame:
    """``(name, total)`` of every source, with its ``target`` in words.

    Sources take the weights in turn, in order of their names.  Together they
    get ``share`` times all words; what a source cannot give within
    ``max_passes`` goes to the others by weight.
    """
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    turn = F.pmod(F.row_number().over(W.orderBy("name")) - 1, F.lit(len(weights))) + 1
    weighted = (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
        .withColumn("most", F.col("total") * float(max_passes))
        .withColumn("wanted", F.sum("total").over(everything) * float(share))
    )
    # With the sources before this one (by most / weight) full, the rest would
    # get this level per unit of weight.  The highest level is where all fit.
    order = W.orderBy(F.col("most") / F.col("weight"), "name")
    earlier, later = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    levels = weighted.withColumn("level", (F.col("wanted") - full) / F.sum("weight").over(later))
    return levels.select(
        "name", "total", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def split_blocks(counts: np.ndarray, shards: int, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deal ``counts[s]`` blocks of every source ``s`` to the shards."""
    nodes = [(0, shards, counts.astype(np.int64))]
    while nodes:
        first, width, mine = nodes.pop()
        if width == 1:
            yield first, mine
            continue
        left = width // 2
        share = int(mine.sum()) * left // width
        random = np.random.default_rng((seed, first, width))
        drawn = random.multivariate_hypergeometric(mine, share, method="marginals")
        nodes += [(first, left, drawn), (first + left, width - left, mine - drawn)]


def _shard_table(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(name, block, shard)`` for all blocks; each source has at least one."""
    rows = sources.filter("target > 0").select("name", "target").orderBy("name").collect()
    wanted = np.array([row.target for row in rows])
    counts = np.maximum(1, np.round(wanted / max(wanted.sum(), 1) * shards * BLOCKS_PER_SHARD)) if rows else wanted
    dealt, next_block = [], np.zeros(len(rows), np.int64)
    for shard, mine in sorted(split_blocks(counts, shards, seed), key=lambda x: x[0]) if rows else []:
        for s in np.flatnonzero(mine):
            dealt.append((rows[s].name, int(next_block[s]), int(next_block[s] + mine[s]), shard))
        next_block += mine
    spans = sources.sparkSession.createDataFrame(dealt, "name string, first long, last long, shard int")
    return spans.select("name", F.explode(F.sequence("first", F.col("last") - 1)).alias("block"), "shard")


def _last_part(rows: DataFrame, sources: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``again``, whether the last part takes them, and each source's
    ``gap`` to its ``rest``.

    Each round takes what fits in the order of the cells, without the documents
    longer than the gap.  It ends when every gap is below a typical document or
    nothing is left that fits.
    """
    running = W.partitionBy("name").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy("name", "cell").orderBy(F.xxhash64(F.lit(seed), F.lit("place"), "id", "mark"), "id", "mark")
    fits = F.expr("NOT again AND words > 0 AND words <= gap AND gap > typical")
    part = rows.withColumn("again", F.lit(False))
    gaps = sources.select("name", F.col("rest").alias("gap"), "typical")
    while True:
        open_ = part.join(small(gaps), "name").withColumn("fits", F.coalesce(fits, F.lit(False)))
        cells = stored(open_.filter("fits").groupBy("name", "cell").agg(F.sum("words").alias("sum")))
        if cells.isEmpty():
            return part, gaps
        before = cells.select("name", "cell", F.coalesce(F.sum("sum").over(running), F.lit(0)).alias("before"))
        reached = F.col("before") + F.sum(F.expr("if(fits, words, 0)")).over(inside)
        taken = F.col("again") | (F.col("fits") & (reached <= F.col("gap")))
        part = stored(open_.join(before, ["name", "cell"], "left").select(*rows.columns, taken.alias("again")))
        sums = part.groupBy("name").agg(F.sum(F.expr("if(again, words, 0)")).alias("sum"))
        gaps = stored(sources.join(sums, "name").select("name", (F.col("rest") - F.col("sum")).alias("gap"), "typical"))


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    max_passes: int = 2,
    shards: int | None = None,
    seed: int = 7,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """One row per distinct document: its words, its source's words and target,
    and ``shards``, the output shard of every copy that the mix takes.

    The same documents and seed give the same plan, whatever their order or
    partitions.  Documents without words are never drawn.  A null source is a
    source of its own.  Rows are one document, drawn together, if their key,
    source and text are equal: ``n_rows`` counts them and ``mark`` tells apart
    what else shares a key or has none.
    """
    random = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), "id", "mark")
    rows = stored(
        docs.select(F.col(key).alias("id"), _mark(text, source).alias("mark"), _source_name(source).alias("name"), count_words(text).alias("size"))
        .groupBy("id", "mark", "name", "size")
        .agg(F.count("*").alias("n_rows"))
        .withColumns({"words": F.col("size") * F.col("n_rows"), "cell": F.pmod(random("order"), F.lit(CELLS))})
    )
    cells = rows.groupBy("name", "cell").agg(F.sum("words").alias("words"))
    totals = cells.groupBy("name").agg(F.sum("words").alias("total"))
    passes = F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total") + 1e-9)).otherwise(0)
    typical = rows.filter("words > 0").groupBy("name").agg(F.percentile_approx("words", 0.5).alias("typical"))
    sources = stored(
        source_targets(totals, weights, share, max_passes)
        .join(typical, "name", "left")
        .withColumn("passes", passes.cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("total")))
    )
    part, gaps = _last_part(rows, sources, seed)
    short = stored(gaps.filter("gap > typical").select("name", F.col("gap").alias("old")))
    if not short.isEmpty():
        longer_first = F.col("cell") - CELLS * F.floor(F.log2(F.greatest("words", F.lit(1))))
        redrawn, new = _last_part(rows.join(small(short), "name", "left_semi").withColumn("cell", longer_first), sources, seed)
        better = stored(new.join(short, "name").filter("gap < old").select("name", "gap", "typical"))
        swap = lambda old, new: old.join(small(better), "name", "left_anti").unionByName(new.join(small(better), "name", "left_semi"))
        part, gaps = stored(swap(part, redrawn)), stored(swap(gaps, better))
    part = part.join(small(sources), "name")
    # One more document closes most of the gap that whole documents leave.
    off = F.abs(F.col("words") - F.col("gap"))
    last = (
        part.filter("NOT again AND size > 0").join(small(gaps.select("name", "gap")), "name").filter(off < F.col("gap"))
        .groupBy("name").agg(F.min(F.struct(off, "id", "mark")).alias("best")).select("name", F.struct("best.id", "best.mark").alias("last"))
    )
    copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("again") | F.struct("id", "mark").eqNullSafe(F.col("last"))).cast("int"))
    drawn = part.join(small(stored(last)), "name", "left").withColumn("copies", F.coalesce(copies, F.lit(0)))
    if shards is None:
        wanted = sources.agg(F.sum("target")).first()[0] or 0
        shards = min(MOST_SHARDS, max(FEWEST_SHARDS, int(wanted // SHARD_WORDS)))
    table = stored(_shard_table(sources, shards, seed))
    blocks = stored(table.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("block", "shard"))).alias("blocks")))
    pick = lambda copy: F.element_at("blocks", (F.pmod(F.xxhash64(F.lit(seed), copy, "id", "mark"), F.size("blocks")) + 1).cast("int"))["shard"]
    return drawn.join(small(blocks), "name", "left").select(
        F.col("id").alias(key),
        "mark",
        "n_rows",
        "size",
        F.col("total").alias("source_size"),
        "target",
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(1), "copies"), pick)).otherwise(F.array().cast("array<int>")).alias("shards"),
    )


def mixed(docs: DataFrame, plan: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The drawn documents with all their columns, one row per copy, each
    output shard together and in random order."""
    drawn = stored(plan.filter("size(shards) > 0").select(F.col(key).alias("key"), "mark", "shards"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("id"), _mark(text, source).alias("same"))
    copies = rows.join(small(drawn), F.col("id").eqNullSafe(F.col("key")) & (F.col("same") == F.col("mark")))
    copies = copies.select("doc", "id", "mark", F.posexplode("shards").alias("copy", "shard"))
    return copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("id", "mark", "copy")).select("doc.*")
