"""Near-duplicate documents by their word shingles.

Every text becomes a signature of 128 minimum hashes, 16 bits each.  Two texts
whose shingle sets overlap by 75% differ in about 32 of them, and in more than
``MAX_DISTANCE`` hardly ever (about once in 10,000 pairs of exactly 75%, far
less above).  To find all pairs within that distance without comparing all
signatures, the signature is cut into 26 chunks.  Two signatures that differ in
at most 51 places differ in at most one place of some chunk, so each chunk is
entered once for each place left out, and such pairs meet under an equal entry.

Each class that meets others under an entry is compared with the entry's first
one.  Links found so join most of a group of near copies; what they leave apart is
then compared within the entries, by a sketch of 1024 bits.  Pairs that pass are
judged on their full shingle sets.
Documents with equal sets are one class throughout, so copies make no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.components import connected_components
from eventsieve.llm.stored import light, small, written
from eventsieve.llm.textbytes import TextBlock, blocks, mix

WORDS = 5
PERCENT = 75
PLACES = 128
CHUNKS = np.array_split(np.arange(PLACES), 26)
MAX_DISTANCE = 2 * len(CHUNKS) - 1

#: Entries shared by more classes than this are compared in several tasks.
BLOCK = 1024

#: Sketches of texts that overlap by 75% differ in 128 bits on average, and in more
#: than ``SKETCH_DISTANCE`` about once in 20,000 pairs.
SKETCH_BITS = 1024
SKETCH_DISTANCE = 169

_random = np.random.default_rng(20240229)
FLIPS = _random.integers(0, 1 << 32, PLACES + SKETCH_BITS, dtype=np.uint32)[:, None]
FACTORS = _random.integers(0, 1 << 32, PLACES + SKETCH_BITS, dtype=np.uint32)[:, None] | np.uint32(1)
WORD_FACTORS = _random.integers(0, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
ENTRY_TAGS = _random.integers(0, 1 << 63, PLACES, dtype=np.uint64)


def shingle_sets(block: TextBlock) -> Iterator[np.ndarray]:
    """Each text's distinct five-word shingles as sorted 64-bit hashes.

    A text of one to four words has all of them as its only shingle; a text
    without words has none.
    """
    codes, starts = block.word_hashes(fold_case=True), block.first_word
    for first, last in zip(starts[:-1], starts[1:]):
        words = codes[first:last]
        width = min(WORDS, len(words))
        if not width:
            yield np.empty(0, np.uint64)
            continue
        count = len(words) - width + 1
        total = np.full(count, np.uint64(width))
        for k in range(width):
            total += words[k : k + count] * WORD_FACTORS[k]
        shingles = np.sort(mix(total))
        yield shingles[np.r_[True, shingles[1:] != shingles[:-1]]]


def least_hashes(shingles: np.ndarray, functions: slice) -> np.ndarray:
    """The set's minimum under each of some hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    flips, factors = FLIPS[functions], FACTORS[functions]
    least = np.full(len(flips), 0xFFFFFFFF, np.uint32)
    step = (1 << 18) // len(flips)
    for first in range(0, len(values), step):
        part = (values[first : first + step] ^ flips) * factors
        np.minimum(least, part.min(axis=1), out=least)
    return least


def signature(shingles: np.ndarray) -> np.ndarray:
    return (least_hashes(shingles, slice(PLACES)) >> np.uint32(3)).astype(np.uint16)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of ``SKETCH_BITS`` further minimum hashes, packed."""
    return np.packbits((least_hashes(shingles, slice(PLACES, None)) >> np.uint32(8) & np.uint32(1)).astype(bool))


def signatures(text: str | Column) -> Column:
    """Struct of a text's set size, two hashes of the whole set, and signature."""

    def sign(texts: pa.Array) -> pa.Array:
        sizes, low, high, marks = [], [], [], []
        for block in blocks(texts):
            for shingles in shingle_sets(block):
                sizes.append(len(shingles))
                low.append(int(shingles.sum(dtype=np.uint64)) - (1 << 63))
                high.append(int(mix(shingles).sum(dtype=np.uint64)) - (1 << 63))
                marks.append(signature(shingles).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(marks, pa.binary())],
            names=["n", "low", "high", "signature"],
        )

    sign.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sign, "n long, low long, high long, signature binary")(text)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """128 index entries per signature: each chunk with each place left out.

    An entry's last seven bits are the place.  Each entry repeats the row's
    columns before the signature, which comes last.
    """
    for batch in batches:
        for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
            marks = _matrix(part.column("signature"), np.uint16).astype(np.uint64)
            codes = mix(marks + (np.arange(PLACES, dtype=np.uint64) << np.uint64(16)) + np.uint64(1))
            for chunk in CHUNKS:
                inside = codes[:, chunk]
                entries = mix(inside.sum(axis=1, dtype=np.uint64)[:, None] - inside + ENTRY_TAGS[chunk])
                entries = entries & ~np.uint64(PLACES - 1) | chunk.astype(np.uint64)
                carried = [pa.concat_arrays([column] * len(chunk)) for column in part.columns[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entries.T.ravel().view(np.int64)), *carried], names=["entry", *part.schema.names[:-1]]
                )


def similar_size(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * np.minimum(a, b) >= PERCENT * np.maximum(a, b)


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of an entry's first id and each other one, from rows sorted by entry and id."""
    entry = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entries, ids = (batch.column(k).to_numpy() for k in ("entry", "id"))
        heads = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])
        lengths = np.diff(np.r_[heads, len(ids)])
        firsts = np.repeat(ids[heads], lengths)
        if entries[0] == entry:
            firsts[: lengths[0]] = first
        entry, first = entries[-1], firsts[-1]
        pairs = np.unique(np.stack([firsts, ids])[:, firsts != ids], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures are within ``MAX_DISTANCE``."""
    for batch in batches:
        if batch.num_rows:
            a, b = (_matrix(batch.column(c), np.uint16) for c in ("signature_a", "signature_b"))
            near = (a != b).sum(axis=1) <= MAX_DISTANCE
            yield batch.select(["a", "b"]).filter(pa.array(near))


def first_shared_place(differ: np.ndarray) -> np.ndarray:
    """The first place whose entry two signatures share, from where they differ."""
    shared = np.zeros(differ.shape, bool)
    for chunk in CHUNKS:
        inside = differ[:, chunk]
        shared[:, chunk] = inside.sum(axis=1)[:, None] == inside
    return shared.argmax(axis=1)


def close_in_blocks(rows: pa.Table) -> pa.Table:
    """Pairs of one block pair that are close and not yet in one component.

    A pair may meet under several entries; it is judged under the first only.
    """
    place = rows["entry"][0].as_py() & (PLACES - 1)
    left, right = (rows.filter(pc.field("side") == side) for side in (0, 1))
    one_block = rows["left"][0] == rows["right"][0]
    sides = (left, left if one_block else right)
    found = [np.empty((2, 0), np.int64)]
    if all(t.num_rows for t in sides):
        marks = [_matrix(t["signature"].combine_chunks(), np.uint16) for t in sides]
        bits = [_matrix(t["sketch"].combine_chunks(), np.uint64) for t in sides]
        ids, parts, sizes = ([t[c].to_numpy() for t in sides] for c in ("id", "component", "n"))
        for first in range(0, len(ids[0]), 32):
            tile = slice(first, first + 32)
            near = (parts[0][tile, None] != parts[1]) & similar_size(sizes[0][tile, None], sizes[1])
            if one_block:
                near &= ids[0][tile, None] < ids[1]
            i, j = np.nonzero(near)
            i += first
            close = np.bitwise_count(bits[0][i] ^ bits[1][j]).sum(axis=1, dtype=np.int32) <= SKETCH_DISTANCE
            i, j = i[close], j[close]
            differ = marks[0][i] != marks[1][j]
            once = (differ.sum(axis=1) <= MAX_DISTANCE) & (first_shared_place(differ) == place)
            found.append(np.stack([ids[0][i[once]], ids[1][j[once]]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirm_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets overlap enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _of_shingles(text: str | Column, measure: Callable[[np.ndarray], np.ndarray]) -> Column:
    """The bytes of an array made from each text's shingle set."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([measure(s).tobytes() for block in blocks(texts) for s in shingle_sets(block)], pa.binary())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(text)


def _both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the column of either side's row."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of classes that pass on their full sets, which are read anew for
    the documents concerned only."""
    ids = written(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    sets = written(texts.join(small(ids), "id", "left_semi").select("id", _of_shingles("text", np.asarray).alias("set")))
    return written(_both(pairs, light(sets, "set"), "set").mapInArrow(confirm_sets, "a long, b long"))


def _in_different(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose sides are not in one component."""
    for side in ("a", "b"):
        named = components.select(F.col("id").alias(side), F.col("component").alias(f"component_{side}"))
        pairs = pairs.join(named, side, "left")
    part = lambda side: F.coalesce(f"component_{side}", side)
    return pairs.filter(part("a") != part("b")).select("a", "b")


def _apart_in_entries(classes: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Close pairs that share an entry with a third class and lie in different
    components.  Entries that lie within one component need no comparison; the
    others are compared in pairs of blocks."""
    named = classes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows = named.select("id", "component", "signature").mapInArrow(index_entries, "entry long, id long, component long")
    mixed = rows.groupBy("entry").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.count("*").alias("members"),
        F.min("component").alias("x"),
        F.max("component").alias("y"),
    )
    sketches = texts.join(small(classes.select("id")), "id", "left_semi").select("id", _of_shingles("text", sketch).alias("sketch"))
    marks = written(classes.select("id", "n", "signature").join(sketches, "id"))
    mixed = written(mixed.filter("members > 2 AND x != y").select("entry", "blocks"))
    rows = (
        rows.join(small(mixed), "entry")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "entry",
            "id",
            "component",
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
        )
        .join(light(marks, "sketch"), "id")
    )
    return rows.groupBy("entry", "left", "right").applyInArrow(close_in_blocks, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every document.

    Documents are linked when their sets of five-word shingles overlap by 75%
    or more; a component holds all that links reach, and its smallest key is
    the one kept.  A text without words (or null) links with nothing.  Rows
    that share a key count as one document; rows without a key are returned
    with a null component and kept.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = written(texts.select("id", signatures("text").alias("s")).select("id", "s.*"))
    usable = signed.filter("n > 0 AND id IS NOT NULL")
    classes = written(usable.groupBy("low", "high", "n", "signature").agg(F.min("id").alias("id")))
    entries = classes.select("id", "signature").mapInArrow(index_entries, "entry long, id long")
    met = written(
        entries.repartition("entry").sortWithinPartitions("entry", "id").mapInArrow(meetings, "a long, b long").distinct()
    )


    def close(pairs: DataFrame) -> DataFrame:
        return written(_both(pairs, classes, "signature").mapInArrow(close_signatures, "a long, b long"))

    # Most members of a large group are joined through its smallest one.  Those
    # links come first, and only pairs that they leave apart are judged after.
    links = _confirmed(close(met.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")), texts)
    apart = written(_in_different(met, connected_components(links, written)))
    links = links.union(_confirmed(close(apart), texts))
    meeting = written(met.select(F.col("a").alias("id")).union(met.select("b")).distinct())
    meeting = written(classes.join(small(meeting), "id", "left_semi"))
    apart = written(_apart_in_entries(meeting, connected_components(links, written), texts))
    links = links.union(_confirmed(apart, texts))
    same_key = usable.join(classes.withColumnRenamed("id", "class"), ["low", "high", "n", "signature"]).select("id", "class")
    return _members(signed, same_key, links, key)


def _members(signed: DataFrame, same: DataFrame, links: DataFrame, key: str) -> DataFrame:
    repeated = same.groupBy("id").agg(F.min("class").alias("x"), F.max("class").alias("y")).filter("x != y")
    again = same.join(repeated.select("id"), "id", "left_semi")
    components = connected_components(links.union(again.select("id", "class")), written)
    classes = same.groupBy("id").agg(F.min("class").alias("class"))
    named = (
        classes.join(components.withColumnRenamed("id", "class"), "class", "left")
        .select(F.col("id"), F.coalesce("component", "class").alias("component"))
    )
    return (
        signed.select("id", "n")
        .join(named, "id", "left")
        .select(
            F.col("id").alias(key),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without all but one of each group of near duplicates.

    Of rows that share a key one is kept; rows without a key all are.
    """
    dropped = written(near_duplicates(docs, text, key).filter("NOT kept").select(key).distinct())
    kept = docs.join(small(dropped), key, "left_anti")
    repeated = written(kept.groupBy(key).count().filter(F.col(key).isNotNull() & (F.col("count") > 1)).select(key))
    if repeated.isEmpty():
        return kept
    row = F.struct("*")
    again = kept.join(small(repeated), key, "left_semi").select(F.col(key).alias("id"), row.alias("row"))
    one = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    names = ["`" + name.replace("`", "``") + "`" for name in docs.columns]
    alone = kept.join(small(repeated), key, "left_anti").select(*names)
    return alone.union(again.groupBy("id").agg(one).select("row.*"))
