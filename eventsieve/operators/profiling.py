"""Profiles of event tables: repeats, rescued keys and NULL leaves.

Each profile is one or two aggregations with map-side partial aggregation, so
a hot key (one customer or one event id on a third of the rows) is combined
inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.jsontext import JSON_OPTIONS


def row_fingerprint(df: DataFrame) -> Column:
    """A 128-bit fingerprint of the whole row, nested fields included.

    The row is first written as JSON, which is injective for one schema (a NULL
    field is omitted, a NULL array element is written as null), so equal
    fingerprints mean equal rows but for a 2^-128 chance.
    """
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS)))


def duplicate_ids(df: DataFrame, id_column: str = "event_id") -> DataFrame:
    """Ids on two or more rows: id, n_rows, n_variants (distinct whole rows).

    Rows with a NULL id are left out.  Each row is reduced to its id and
    fingerprint where it is read, so that is all a shuffle moves.  Copies are
    counted by (id, fingerprint) first, within each task before the shuffle, and
    then by id; an id on a third of all rows is spread over its versions.
    """
    return (
        df.filter(F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias(id_column), row_fingerprint(df).alias("_fp"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(id_column)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_variants"))
        .filter("n_rows >= 2")
    )


def row_and_distinct_counts(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_distinct (distinct whole rows, NULL equal to NULL).

    Rows are grouped by their fingerprint, which is all that is shuffled.
    """
    copies = df.groupBy(row_fingerprint(df).alias("_fp")).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )


def rescued_keys(rescued: Column) -> Column:
    """Distinct top-level keys of a rescue object; NULL for '', '{}' gives an
    empty array, and NULL or text that is not a JSON object gives NULL."""
    return F.array_distinct(F.json_object_keys(rescued))


def rescued_key_counts(df: DataFrame, rescue_column: str = "_rescued_data") -> DataFrame:
    """rescued_key, n_rows: rows whose rescue object has that key."""
    keys = df.select(F.explode(rescued_keys(F.col(rescue_column))).alias("rescued_key"))
    return keys.groupBy("rescued_key").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def rescued_value(rescue_column: str, key: str) -> Column:
    """The rescued value under ``key`` as text (JSON null gives NULL)."""
    import re

    path = f"$.{key}" if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key) else "$['" + key + "']"
    return F.get_json_object(F.col(rescue_column), path)


def has_rescued_key(rescue_column: str, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(F.col(rescue_column)), key), F.lit(False))


# ---- NULL leaf profile -------------------------------------------------------


def _segments(path: str) -> list[tuple[str, bool]]:
    out = []
    for seg in path.split("."):
        out.append((seg[:-2], True) if seg.endswith("[]") else (seg, False))
    return out


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_path(base: str | None, names: Sequence[str]) -> str:
    parts = ([base] if base else []) + [_q(n) for n in names]
    return ".".join(parts)


def _split_chain(path: str) -> tuple[tuple[tuple[str, ...], ...], tuple[str, ...]]:
    """('a.b[].c[].d') -> ((('a', 'b'), ('c',)), ('d',)): the field names
    leading to each enclosing array, and the leaf's names inside the innermost."""
    chain: list[tuple[str, ...]] = []
    current: list[str] = []
    for name, is_array in _segments(path):
        current.append(name)
        if is_array:
            chain.append(tuple(current))
            current = []
    return tuple(chain), tuple(current)


def _elements_sql(chain: tuple[tuple[str, ...], ...]) -> str:
    """All elements of the innermost array of a chain, across the outer arrays
    of one row; NULL arrays and NULL outer elements contribute none."""
    flat = _sql_path(None, chain[0])
    for names in chain[1:]:
        flat = f"flatten(filter(transform({flat}, e -> {_sql_path('e', names)}), a -> a IS NOT NULL))"
    return flat


def null_leaf_profile(df: DataFrame, leaf_paths: Sequence[str]) -> DataFrame:
    """path, n_positions, n_null for each leaf path (``[]`` after array names).

    A leaf outside arrays has one position per row.  A leaf inside arrays has
    one position per element of its innermost enclosing array, over all
    non-NULL arrays whose ancestors are present; a NULL element or a NULL
    struct on the way to the leaf counts as a NULL leaf.

    All leaves are counted in one pass.  Leaves under the same chain of arrays
    share one ``aggregate`` over that chain's elements carrying a counter per
    leaf; one aggregation then sums the counters and the wide row is unpivoted
    to one row per path.  The expressions are written as SQL text so that a
    contract with hundreds of leaves is planned in one step.
    """
    by_chain: dict[tuple, list[tuple[int, tuple[str, ...]]]] = {}
    for i, path in enumerate(leaf_paths):
        chain, leaf = _split_chain(path)
        by_chain.setdefault(chain, []).append((i, leaf))
    elements, per_row, sums = [], [], ["count(1) AS rows"]
    for c, (chain, leaves) in enumerate(by_chain.items()):
        if not chain:
            for i, leaf in leaves:
                per_row.append(f"IF({_sql_path(None, leaf)} IS NULL, 1L, 0L) AS f{i}")
                sums.append(f"sum(f{i}) AS n{i}")
            continue
        elements.append(f"{_elements_sql(chain)} AS e{c}")
        zero = ", ".join(f"'n{i}', 0L" for i, _ in leaves)
        step = ", ".join(f"'n{i}', acc.n{i} + IF({_sql_path('x', leaf)} IS NULL, 1L, 0L)" for i, leaf in leaves)
        per_row.append(f"IF(e{c} IS NULL, 0L, CAST(size(e{c}) AS BIGINT)) AS p{c}")
        per_row.append(f"aggregate(e{c}, named_struct({zero}), (acc, x) -> named_struct({step})) AS c{c}")
        sums.append(f"sum(p{c}) AS rows{c}")
        sums += [f"sum(c{c}.n{i}) AS n{i}" for i, _ in leaves]
    kept = df.selectExpr(*(["*"] + elements)) if elements else df
    counted = kept.selectExpr(*(per_row or ["1 AS one"])).selectExpr(*sums)
    rows = []
    for c, (chain, leaves) in enumerate(by_chain.items()):
        positions = f"rows{c}" if chain else "rows"
        for i, _ in leaves:
            literal = "'" + leaf_paths[i].replace("'", "''") + "'"
            rows.append(f"{literal}, {positions}, n{i}")
    stacked = counted.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (path, n_positions, n_null)")
    return stacked.select(
        "path",
        F.coalesce(F.col("n_positions"), F.lit(0)).cast("bigint").alias("n_positions"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
    )
