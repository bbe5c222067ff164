"""SimHash fingerprints, and search for near ones, in built-in functions only.

Every word hashes to 128 bits and votes on each with its weight, the square of
its length (up to 16 characters): long words say more about a text than the
short ones that all texts share.  A bit is set when more than half of the
weight is for it.  To count votes, each word's bits are spread two to a long,
32 binary places apart, and summed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventsieve.llm.components import connected_components
from eventsieve.llm.stored import release_shuffles, small, stored

HEX_DIGITS = 32
#: Two bits of a hash, one in each half of a long.
PAIR = (1 << 32) | 1
#: Of copies of 250 to 700 words, 94% lie within this many bits with 1% of their
#: words replaced, and 66% with 3% replaced.  Unrelated texts differ in about 62.
#: More bits would find more, but take many more tables with shorter keys.
NEAR_BITS = 10


def fingerprints(texts: DataFrame, text: str, *keys: str) -> DataFrame:
    """``keys`` and the text's ``fingerprint``, 32 hexadecimal digits.

    Equal texts have equal fingerprints.  A null text or one without words has
    all zeros.  Rows with the same keys count as one text.  Texts may have up to
    60 million words.
    """
    words = texts.select(*keys, F.explode_outer(F.split(text, r"[\x20\x09-\x0D]+")).alias("_word"))
    size = F.least(F.coalesce(F.char_length("_word"), F.lit(0)), F.lit(16))
    weight = F.ceil(size * size / 4).cast("long")
    hashed = words.select(*keys, weight.alias("_w"), F.xxhash64("_word").alias("_h0"), F.xxhash64("_word", F.lit(1)).alias("_h1"))
    votes = [
        F.sum(F.shiftright(f"_h{half}", bit).bitwiseAND(F.lit(PAIR)) * F.col("_w")).alias(f"_v{half}_{bit}")
        for half in (0, 1)
        for bit in range(32)
    ]
    summed = hashed.groupBy(*keys).agg(F.sum("_w").alias("_all"), *votes)

    def digits(half: int, high: bool) -> Column:
        value = F.lit(0).cast("long")
        for bit in range(32):
            votes = F.col(f"_v{half}_{bit}")
            lane = F.shiftrightunsigned(votes, 32) if high else votes.bitwiseAND(F.lit((1 << 32) - 1))
            value = value + F.when(2 * lane > F.col("_all"), F.lit(1 << bit)).otherwise(F.lit(0))
        return F.lpad(F.lower(F.hex(value)), 8, "0")

    return summed.select(*keys, F.concat(*(digits(half, high) for half in (0, 1) for high in (True, False))).alias("fingerprint"))


def _part(fingerprint: str | Column, i: int) -> Column:
    return F.conv(F.substring(fingerprint, 8 * i + 1, 8), 16, 10).cast("long")


def distance(a: str | Column, b: str | Column) -> Column:
    """In how many of their 128 bits two fingerprints differ."""
    return sum((F.bit_count(_part(a, i).bitwiseXOR(_part(b, i))) for i in range(4)), F.lit(0))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of bits in which two fingerprints agree, 0 to 1."""
    return 1 - distance(a, b) / F.lit(4.0 * HEX_DIGITS)


def _signed(x: int) -> Column:
    return F.lit(x - (x >> 63 << 64)).cast("long")


def _halves(mask: int) -> tuple[Column, Column]:
    return _signed(mask >> 64), _signed(mask & (1 << 64) - 1)


def _blocks(radius: int) -> list[int]:
    """``radius + 2`` masks that share out the bits.  Fingerprints within the
    radius agree in at least two of them."""
    cuts = [4 * HEX_DIGITS * i // (radius + 2) for i in range(radius + 3)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]


def block_tables(prints: DataFrame, radius: int, *keep: str) -> DataFrame:
    """One table for each two blocks of the bits, all in one: every fingerprint
    with the ``key`` of its content there, its halves ``high`` and ``low``, and
    ``last``, the later of the two blocks."""
    masks = _blocks(radius)
    tables = F.array(
        *(
            F.struct(F.lit(j).alias("last"), *(m.alias(n) for m, n in zip(_halves(masks[i] | masks[j]), ("high", "low"))))
            for i, j in combinations(range(len(masks)), 2)
        )
    )
    half = lambda i: F.shiftleft(_part("fingerprint", i), 32).bitwiseOR(_part("fingerprint", i + 1))
    key = F.xxhash64("t.high", "t.low", F.col("high").bitwiseAND(F.col("t.high")), F.col("low").bitwiseAND(F.col("t.low")))
    rows = prints.select(*keep, half(0).alias("high"), half(2).alias("low"))
    return rows.select("*", F.explode(tables).alias("t")).select(*keep, "high", "low", "t.last", key.alias("key"))


def _gap(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}{x}").bitwiseXOR(F.col(f"{b}{x}"))) for x in ("high", "low")), F.lit(0))


def near_groups(prints: DataFrame, radius: int = NEAR_BITS) -> DataFrame:
    """``(id, group)`` for ``prints (id, fingerprint)`` with distinct fingerprints:
    the smallest id that is reached over fingerprints within ``radius``.

    Only ids that reach another one are returned, and no link is missed.  Within
    a key of the block tables, neighbours are linked first.  What these links
    join counts as one, so a large group of near copies does not give all its
    pairs: only rows of different groups meet again.
    """
    order = W.partitionBy("key").orderBy("high", "low")
    before = F.lag(F.struct("id", "high", "low")).over(order)
    rows = block_tables(prints, radius, "id").drop("last").withColumns({"before": before, "after": F.lead("id").over(order)})
    met = stored(rows.filter("before IS NOT NULL OR after IS NOT NULL").drop("after"))
    release_shuffles(prints.sparkSession)
    links = met.filter(_gap("", "before.") <= radius).select(F.col("id").alias("a"), F.col("before.id").alias("b"))
    groups = stored(connected_components(links))
    group = F.coalesce("component", "id").alias("group")
    met = met.join(small(groups), "id", "left").select("key", "high", "low", group)
    pairs = met.alias("a").join(met.alias("b"), "key").filter((F.col("a.group") < F.col("b.group")) & (_gap("a.", "b.") <= radius))
    more = pairs.select(F.col("a.group").alias("a"), F.col("b.group").alias("b")).distinct()
    return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)).select(
        "id", F.col("component").alias("group")
    )


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``(a, b, distance)`` of different fingerprints within ``radius``.

    A pair is returned from the first block table that has it only.  Equal
    fingerprints are one entry.  Large groups of near copies give very many
    pairs; :func:`near_groups` does not list them.
    """
    masks = _blocks(radius)
    entries = block_tables(prints.select("fingerprint").distinct(), radius)
    a = entries.select("key", "last", F.col("high").alias("a_high"), F.col("low").alias("a_low"))
    b = entries.select("key", F.col("high").alias("b_high"), F.col("low").alias("b_low"))
    high, low = (F.col(f"a_{x}").bitwiseXOR(F.col(f"b_{x}")) for x in ("high", "low"))
    gap = F.bit_count(high) + F.bit_count(low)
    agree = lambda mask: high.bitwiseAND(_halves(mask)[0]).bitwiseOR(low.bitwiseAND(_halves(mask)[1])) == 0
    earlier = sum((((F.col("last") >= k) & agree(mask)).cast("int") for k, mask in enumerate(masks)), F.lit(0))
    once = (F.col("a_high") < F.col("b_high")) | ((F.col("a_high") == F.col("b_high")) & (F.col("a_low") < F.col("b_low")))
    digits = lambda side: F.lower(F.concat(*(F.lpad(F.hex(f"{side}_{x}"), 16, "0") for x in ("high", "low"))))
    pairs = a.join(b, "key").filter(once & (gap <= radius) & (earlier == 2))
    return pairs.select(F.least(digits("a"), digits("b")).alias("a"), F.greatest(digits("a"), digits("b")).alias("b"), gap.alias("distance"))


def likeness_report(edited: DataFrame, *together: str) -> DataFrame:
    """Fingerprints of documents, of their edited texts and of the next ones.

    ``together`` names columns by which the rows were dealt to tasks already:
    votes are then counted where the rows lie.

    ``edited`` has ``doc_id, next_id, text, edited``.  ``near_group`` is the smallest
    doc_id reached over equal fingerprints and those within ``NEAR_BITS``, the
    document's own where there is none; documents without a doc_id have none.
    """
    both = edited.select(
        "doc_id",
        "next_id",
        *together,
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "body"),
    )
    keys = (*together, "doc_id", "next_id", "n_chars", "edited_sha256")
    prints = fingerprints(both, "body", *keys, "version")
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("fingerprint")))
    docs = stored(prints.groupBy(*keys).agg(of(0).alias("fingerprint"), of(1).alias("edited_fingerprint")))
    release_shuffles(edited.sparkSession)
    after = docs.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next"))
    first = stored(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    near = near_groups(first.filter("id IS NOT NULL"))
    groups = first.join(near, "id", "left").select("fingerprint", F.coalesce("group", "id").alias("near_group"))
    return docs.join(after, "next_id", "left").join(groups, "fingerprint").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "_next").alias("near_next"),
        F.when(F.col("doc_id").isNotNull(), F.col("near_group")).alias("near_group"),
    )
