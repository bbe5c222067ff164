"""Landing files in text formats: JSON Lines (nested) and CSV (flat).

Both end in the same contract layout and rescue column as Parquet landings.

* JSON values carry only a kind.  Each line is parsed into a VARIANT and
  every contract field is checked against the kind the row sent (a whole
  number counts for a DOUBLE); any other kind, and every key the contract
  lacks, is rescued as sent.  One pass, no schema inference.
* CSV has no types at all.  Each file is read as text under its own header;
  a cell that converts to its contract type keeps the value, a cell that does
  not is rescued as sent, and a column the contract lacks (a renamed column,
  where case counts) is rescued when the cell is not empty.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.jsontext import json_object, json_text
from eventsieve.operators.drift import NONE, RESCUE, type_sql
from eventsieve.sources.contract import RESCUE_COLUMN
from eventsieve.sources.files import look_up

# A JSON number, written the way JSON allows; such cells are rescued as numbers.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def json_rows(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """JSON Lines files as sent, with kinds inferred; a malformed line keeps
    its text in ``_corrupt_record``, which the contract lacks, so it is rescued."""
    return spark.read.option("mode", "PERMISSIVE").json(list(files))


def json_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """The non-blank lines of JSON Lines files, as text in column ``value``."""
    return spark.read.text(list(files)).filter(F.trim(F.col("value")) != F.lit(""))


def read_json_landing(
    spark: SparkSession, files: Sequence[str], contract: T.StructType, mode: str = RESCUE
) -> DataFrame:
    """JSON Lines landing files (one object per line, NULL fields omitted) in
    the contract layout with drift rescued, each value judged by its own kind."""
    return conform_json_lines(json_lines(spark, files), contract, "value", RESCUE_COLUMN, mode)


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names from one CSV file's header line."""
    return tuple(spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns)


def _rescued_text(text: Column) -> Column:
    return F.when(text.rlike(_JSON_NUMBER), text).otherwise(json_text(text))


def conform_text(
    df: DataFrame, contract: T.StructType, rescue_column: str = RESCUE_COLUMN, mode: str = RESCUE
) -> DataFrame:
    """Type a frame of text columns by a flat contract, rescuing what does not
    fit, or dropping it when ``mode`` is ``none``.

    Columns are taken by position, so names that differ only in case (a
    contract's ``value`` and a producer's ``Value``) never clash.
    """
    names_in = list(df.columns)
    df = df.toDF(*[f"_c{i}" for i in range(len(names_in))])
    position = {n: i for i, n in enumerate(names_in)}
    cols: list[Column] = []
    entries: list[Column] = []
    for f in contract.fields:
        if f.name not in position:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f"_c{position[f.name]}")
        typed = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
        bad = text.isNotNull() & (text != F.lit("")) & typed.isNull()
        entries.append(F.array(F.when(bad, F.struct(F.lit(f.name).alias("k"), _rescued_text(text).alias("v")))))
    names = set(contract.fieldNames())
    for i, c in enumerate(names_in):
        if c not in names:
            text = F.col(f"_c{i}")
            keep = text.isNotNull() & (text != F.lit(""))
            entries.append(F.array(F.when(keep, F.struct(F.lit(c).alias("k"), _rescued_text(text).alias("v")))))
    if entries and mode != NONE:
        present_entries = F.filter(F.concat(*entries) if len(entries) > 1 else entries[0], lambda e: e.isNotNull())
        cols.append(json_object(present_entries).alias(rescue_column))
    else:
        cols.append(F.lit(None).cast("string").alias(rescue_column))
    return df.select(*cols)


def csv_groups(spark: SparkSession, files: Sequence[str]) -> list[DataFrame]:
    """CSV files as text, one frame per distinct header.

    Files are grouped by header because a CSV reader maps later files'
    columns by position; each group is read under its own header.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    headers = look_up(lambda f: csv_header(spark, f), files)
    for f in files:
        groups.setdefault(headers[f], []).append(f)
    return [
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(paths)
        for paths in groups.values()
    ]


# ---- JSON by value kind -------------------------------------------------------
#
# Each line is parsed into a VARIANT, which keeps every value's own kind, and
# every contract field is checked against the kind of the value that row sent.
# One pass, no inference, and a row is judged on its own values only.  A value
# that fits the contract as a whole is converted at once; only one that does not
# is looked into field by field.

_INTEGRAL_KINDS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"
_NUMBER_KINDS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"
_ENTRY_TYPE = "array<struct<k:string,v:string>>"
_NO_ENTRIES = f"CAST(array() AS {_ENTRY_TYPE})"
# Key under which a line that is not a JSON object is rescued whole.
CORRUPT_KEY = "_corrupt_record"


def _sql_lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _kind_ok(dt: T.DataType, kind: str) -> str:
    if isinstance(dt, T.StringType):
        return f"{kind} = 'STRING'"
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return f"({kind} IN {_NUMBER_KINDS} OR {kind} LIKE 'DECIMAL%')"
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return f"{kind} IN {_INTEGRAL_KINDS}"
    if isinstance(dt, T.BooleanType):
        return f"{kind} = 'BOOLEAN'"
    if isinstance(dt, T.StructType):
        return f"{kind} LIKE 'OBJECT%'"
    if isinstance(dt, T.ArrayType):
        return f"{kind} LIKE 'ARRAY%'"
    return f"{kind} = {_sql_lit(dt.simpleString().upper())}"


def _shape(dt: T.DataType) -> str:
    """A regular expression for what ``schema_of_variant`` says of values that
    fit ``dt`` throughout.  It names an object's keys in sorted order."""
    if isinstance(dt, T.StructType):
        fields = ""
        for f in sorted(dt.fields, key=lambda f: f.name):
            name = f.name if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", f.name) else "`" + f.name.replace("`", "``") + "`"
            fields += f"(?:{re.escape(name)}: {_shape(f.dataType)}(?:, |(?=>)))?"
        shape = f"OBJECT<{fields}>"
    elif isinstance(dt, T.ArrayType):
        shape = f"ARRAY<{_shape(dt.elementType)}>"
    elif isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        shape = r"BIGINT|DOUBLE|FLOAT|DECIMAL\([0-9]+, ?[0-9]+\)"
    elif isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        shape = "BIGINT"
    else:
        shape = re.escape(dt.simpleString().upper())
    return f"(?:VOID|{shape})"


def _fits(v: str, dt: T.DataType) -> str:
    """Whether a variant has nothing that ``dt`` lacks or types otherwise."""
    return f"coalesce(schema_of_variant({v}) RLIKE {_sql_lit('^' + _shape(dt) + '$')}, true)"


def _present(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def _rescue_entry(key: str, v: str, when: str) -> str:
    return f"array(IF({when}, named_struct('k', {key}, 'v', to_json({v})), NULL))"


def _concat(parts: list[str]) -> str:
    if not parts:
        return _NO_ENTRIES
    return parts[0] if len(parts) == 1 else "concat(" + ", ".join(parts) + ")"


def _path(parts: tuple[str, ...]) -> str:
    return _sql_lit("$" + "".join("[" + _sql_lit(p) + "]" for p in parts))


def _node(base: str, parts: tuple[str, ...]) -> str:
    """The variant at ``parts`` below ``base``; each node is addressed from its
    base by a full path, so expressions stay small however deep the contract."""
    return base if not parts else f"variant_get({base}, {_path(parts)}, 'variant')"


def _unless_it_fits(v: str, ct: T.DataType, value: str, entries: list[str]) -> tuple[str, list[str]]:
    """``value`` and its rescue entries, worked out only where ``v`` does not fit."""
    fits = _fits(v, ct)
    whole = f"variant_get({v}, '$', {_sql_lit(type_sql(ct))})"
    return f"IF({fits}, {whole}, {value})", [f"IF({fits}, {_NO_ENTRIES}, {_concat(entries)})"]


def _variant_value(
    base: str, parts: tuple[str, ...], ct: T.DataType, key: str, depth: int
) -> tuple[str, list[str]]:
    """(typed value, rescue entry arrays) for the variant at ``parts`` below
    ``base`` under type ``ct``.  A node whose parent is not an object reads as
    absent, so only the outermost value of a wrong kind is rescued."""
    v = _node(base, parts)
    kind = f"schema_of_variant({v})"
    ok = f"({_present(v)} AND {_kind_ok(ct, kind)})"
    wrong = f"({_present(v)} AND NOT {_kind_ok(ct, kind)})"
    if isinstance(ct, T.StructType):
        children, entries = [], [_rescue_entry(key, v, wrong)]
        for f in ct.fields:
            value, sub = _variant_value(
                base, parts + (f.name,), f.dataType, f"concat({key}, {_sql_lit('.' + f.name)})", depth
            )
            children.append(f"{_sql_lit(f.name)}, {value}")
            entries += sub
        names = ", ".join(_sql_lit(f.name) for f in ct.fields)
        extras = (
            f"map_filter(try_variant_get({v}, '$', 'map<string,variant>'), "
            f"(k, x) -> NOT array_contains(array({names}), k) AND NOT is_variant_null(x))"
        )
        entries.append(
            f"coalesce(transform(map_entries({extras}), "
            f"e -> named_struct('k', concat({key}, '.', e.key), 'v', to_json(e.value))), {_NO_ENTRIES})"
        )
        value = f"IF({ok}, named_struct({', '.join(children)}), NULL)"
        return _unless_it_fits(v, ct, value, entries)
    if isinstance(ct, T.ArrayType):
        x, i = f"x{depth}", f"i{depth}"
        arr = f"try_variant_get({v}, '$', 'array<variant>')"
        ce = ct.elementType
        if isinstance(ce, (T.StructType, T.ArrayType)):
            inner, _ = _variant_value(x, (), ce, "''", depth + 1)
            _, sub = _variant_value(x, (), ce, f"concat({key}, '[', CAST({i} AS STRING), ']')", depth + 1)
            value = f"IF({ok}, transform({arr}, {x} -> {inner}), NULL)"
            per_element = f"flatten(transform({arr}, ({x}, {i}) -> {_concat(sub)}))"
            return _unless_it_fits(v, ct, value, [_rescue_entry(key, v, wrong), f"coalesce({per_element}, {_NO_ENTRIES})"])
        elem_ok = _kind_ok(ce, f"schema_of_variant({x})")
        all_ok = f"forall({arr}, {x} -> NOT {_present(x)} OR {elem_ok})"
        typed = f"transform({arr}, {x} -> IF({_present(x)}, variant_get({x}, '$', {_sql_lit(ce.simpleString())}), NULL))"
        value = f"IF({ok} AND {all_ok}, {typed}, NULL)"
        return value, [_rescue_entry(key, v, f"({wrong} OR ({ok} AND NOT {all_ok}))")]
    value = f"IF({ok}, variant_get({v}, '$', {_sql_lit(ct.simpleString())}), NULL)"
    return value, [_rescue_entry(key, v, wrong)]


def conform_json_lines(df: DataFrame, contract: T.StructType, text_column: str = "value",
                       rescue_column: str = RESCUE_COLUMN, mode: str = RESCUE) -> DataFrame:
    """JSON text lines in the contract layout, each value judged by its own kind.

    A value of the contract's kind keeps it (a whole number counts for a
    DOUBLE); a value of another kind, and a key the contract lacks, is NULL in
    the contract columns and rescued as sent; JSON null is NULL and rescues
    nothing.  A line that is not a JSON object is rescued whole under
    ``_corrupt_record``.  ``mode='none'`` drops what would be rescued.
    """
    root = "v__"
    parsed = df.selectExpr(f"try_parse_json(`{text_column}`) AS {root}", f"`{text_column}` AS line__").selectExpr(
        root,
        "line__",
        f"{root} IS NOT NULL AND NOT is_variant_null({root}) AND {_fits(root, contract)} AS fits__",
        f"try_variant_get({root}, '$', {_sql_lit(type_sql(contract))}) AS whole__",
    )
    cols, entries = [], []
    for f in contract.fields:
        value, sub = _variant_value(root, (f.name,), f.dataType, _sql_lit(f.name), 0)
        cols.append(f"IF(fits__, whole__.`{f.name}`, {value}) AS `{f.name}`")
        entries += sub
    names = ", ".join(_sql_lit(f.name) for f in contract.fields)
    entries.append(
        f"coalesce(transform(map_entries(map_filter(try_variant_get({root}, '$', 'map<string,variant>'), "
        f"(k, x) -> NOT array_contains(array({names}), k) AND NOT is_variant_null(x))), "
        f"e -> named_struct('k', e.key, 'v', to_json(e.value))), {_NO_ENTRIES})"
    )
    not_object = f"({root} IS NULL OR NOT schema_of_variant({root}) LIKE 'OBJECT%')"
    entries.append(
        f"array(IF(line__ IS NOT NULL AND {not_object}, "
        f"named_struct('k', {_sql_lit(CORRUPT_KEY)}, 'v', "
        f"regexp_replace(substring(to_json(named_struct('v', line__)), 6), '}}$', '')), NULL))"
    )
    if mode == RESCUE:
        present = f"IF(fits__, {_NO_ENTRIES}, filter({_concat(entries)}, e -> e IS NOT NULL))"
        cols.append(f"{present} AS entries__")
        out = parsed.selectExpr(*cols)
        return out.select(
            *[F.col(f"`{f.name}`") for f in contract.fields],
            json_object(F.col("entries__")).alias(rescue_column),
        )
    out = parsed.selectExpr(*cols)
    return out.withColumn(rescue_column, F.lit(None).cast("string"))
