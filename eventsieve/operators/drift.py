"""Schema drift: compare a file's schema with a contract and conform its rows.

Files are read with their *own* schema, never forced into the contract, so no
value is lost or coerced.  :func:`conform` then builds one ``select`` that

* passes every field whose name and type match the contract straight through
  (whole subtrees when they are identical, so nothing is rebuilt needlessly),
* rebuilds structs and array elements that differ below the top, in contract
  field order, keeping a NULL parent NULL,
* yields a typed NULL for a contract field the file lacks or sends with another
  type, and
* collects every non-null value the contract has no place for (new, renamed or
  retyped fields) into a rescue column: a JSON object from dotted path (array
  elements as ``[i]``, from 0) to the original value, keys sorted, NULL when
  nothing was rescued.

Names match exactly, so a change of case is a rename.  Any type change counts,
even INT to BIGINT.  The work is plain column expressions, so it runs inside
whole-stage code generation with no shuffle and no Python on the data path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.jsontext import JSON_OPTIONS, json_object
from eventsieve.sources.contract import RESCUE_COLUMN, sql_type_name

_ENTRY_TYPE = "array<struct<k:string,v:string>>"

RESCUE = "rescue"
NONE = "none"
FAIL_ON_NEW_COLUMNS = "failOnNewColumns"
ADD_NEW_COLUMNS = "addNewColumns"
EVOLUTION_MODES = (RESCUE, NONE, FAIL_ON_NEW_COLUMNS, ADD_NEW_COLUMNS)


class NewFieldsError(RuntimeError):
    """Raised when a landing carries fields the contract lacks and the
    evolution mode does not allow rescuing them."""

    def __init__(self, paths: list[str], widened: T.StructType | None = None):
        self.paths = paths
        self.widened = widened
        super().__init__("new fields not in the contract: " + ", ".join(paths))


@dataclass(frozen=True)
class FieldChange:
    path: str
    change: str  # 'extra', 'missing' or 'retyped'
    file_type: str | None
    contract_type: str | None


def same_type(a: T.DataType, b: T.DataType) -> bool:
    """Exact type equality, field order included, nullability ignored."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return len(a.fields) == len(b.fields) and all(
            fa.name == fb.name and same_type(fa.dataType, fb.dataType)
            for fa, fb in zip(a.fields, b.fields)
        )
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return same_type(a.elementType, b.elementType)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return same_type(a.keyType, b.keyType) and same_type(a.valueType, b.valueType)
    return a == b


def _struct_of(dt: T.DataType) -> T.StructType | None:
    return dt if isinstance(dt, T.StructType) else None


def diff_schema(file_schema: T.StructType, contract: T.StructType) -> list[FieldChange]:
    """Every field that is extra (outermost only), missing or retyped.

    Paths are dotted, with ``[]`` after the name of an array; field order never
    counts.
    """
    out: list[FieldChange] = []

    def walk(ft: T.StructType, ct: T.StructType, prefix: str) -> None:
        cmap = {f.name: f for f in ct.fields}
        fmap = {f.name: f for f in ft.fields}
        for c in ct.fields:
            f = fmap.get(c.name)
            path = prefix + c.name
            if f is None:
                out.append(FieldChange(path, "missing", None, sql_type_name(c.dataType)))
            else:
                compare(f.dataType, c.dataType, path)
        for f in ft.fields:
            if f.name not in cmap:
                out.append(FieldChange(prefix + f.name, "extra", sql_type_name(f.dataType), None))

    def compare(fdt: T.DataType, cdt: T.DataType, path: str) -> None:
        if isinstance(fdt, T.StructType) and isinstance(cdt, T.StructType):
            walk(fdt, cdt, path + ".")
        elif (
            isinstance(fdt, T.ArrayType)
            and isinstance(cdt, T.ArrayType)
            and isinstance(fdt.elementType, T.StructType)
            and isinstance(cdt.elementType, T.StructType)
        ):
            walk(fdt.elementType, cdt.elementType, path + "[].")
        elif not same_type(fdt, cdt):
            out.append(FieldChange(path, "retyped", sql_type_name(fdt), sql_type_name(cdt)))

    walk(file_schema, contract, "")
    return out


def new_field_paths(file_schema: T.StructType, contract: T.StructType) -> list[str]:
    return [c.path for c in diff_schema(file_schema, contract) if c.change == "extra"]


def widen_contract(contract: T.StructType, file_schema: T.StructType) -> T.StructType:
    """Append the file's extra fields (at any depth) to the contract.

    Fields the contract already has keep its type, so a type change stays a
    change; only names the contract lacks are added, at the end of their struct.
    A name that differs from another only in case is left to be rescued: tables
    cannot hold both.
    """

    def merge(ct: T.DataType, ft: T.DataType) -> T.DataType:
        if isinstance(ct, T.StructType) and isinstance(ft, T.StructType):
            fmap = {f.name: f for f in ft.fields}
            fields = [
                T.StructField(c.name, merge(c.dataType, fmap[c.name].dataType) if c.name in fmap else c.dataType, True)
                for c in ct.fields
            ]
            names = {name.lower() for name in ct.fieldNames()}
            for f in ft.fields:
                if f.name.lower() not in names:
                    names.add(f.name.lower())
                    fields.append(T.StructField(f.name, f.dataType, True))
            return T.StructType(fields)
        if isinstance(ct, T.ArrayType) and isinstance(ft, T.ArrayType):
            return T.ArrayType(merge(ct.elementType, ft.elementType), True)
        return ct

    return merge(contract, file_schema)


# The conforming projection is generated as SQL text: a contract with
# hundreds of fields then costs one parse per column instead of thousands of
# calls building expression objects one by one.


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def type_sql(dt: T.DataType) -> str:
    if isinstance(dt, T.StructType):
        return "struct<" + ", ".join(f"{_q(f.name)}: {type_sql(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{type_sql(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{type_sql(dt.keyType)}, {type_sql(dt.valueType)}>"
    return dt.simpleString()


def _null(dt: T.DataType) -> str:
    return f"CAST(NULL AS {type_sql(dt)})"


_JSON_OPTIONS = "map(" + ", ".join(_lit(text) for item in JSON_OPTIONS.items() for text in item) + ")"


def _json_text_sql(value: str) -> str:
    """JSON text of any value (see :func:`eventsieve.functions.jsontext.json_text`)."""
    return f"regexp_replace(substring(to_json(named_struct('v', {value}), {_JSON_OPTIONS}), 6), '}}$', '')"


def _entry(key: str, value: str) -> str:
    """A one-element entry array; the element is NULL when the value is NULL."""
    return f"array(IF({value} IS NULL, NULL, named_struct('k', {key}, 'v', {_json_text_sql(value)})))"


def _concat_entries(parts: list[str]) -> str:
    if not parts:
        return f"CAST(array() AS {_ENTRY_TYPE})"
    if len(parts) == 1:
        return parts[0]
    return "concat(" + ", ".join(parts) + ")"


def _rescue_points(
    ft: T.StructType, ct: T.StructType, whole: bool, names: tuple[str, ...] = ()
) -> list[tuple[str, ...]] | None:
    """Paths inside an array element whose values are rescued (extra fields
    and values of another type), or None when one lies below a nested array.

    Without nested arrays each rescued value can be read as a column of the
    array (``products.gift``), which lets the scan read that field alone."""
    points: list[tuple[str, ...]] = []
    fmap = {f.name: f for f in ft.fields}
    for c in ct.fields:
        f = fmap.get(c.name)
        if f is None or same_type(f.dataType, c.dataType):
            continue
        if whole and isinstance(c.dataType, T.DoubleType) and isinstance(f.dataType, (T.LongType, T.IntegerType)):
            continue
        if isinstance(f.dataType, T.StructType) and isinstance(c.dataType, T.StructType):
            inner = _rescue_points(f.dataType, c.dataType, whole, names + (c.name,))
            if inner is None:
                return None
            points += inner
        elif isinstance(f.dataType, T.ArrayType) and isinstance(c.dataType, T.ArrayType) and isinstance(
            f.dataType.elementType, (T.StructType, T.ArrayType)
        ) and type(f.dataType.elementType) is type(c.dataType.elementType):
            return None
        else:
            points.append(names + (c.name,))
    names_in_contract = set(ct.fieldNames())
    points += [names + (f.name,) for f in ft.fields if f.name not in names_in_contract]
    return points


def _column_entries(array_expr: str, names: tuple[str, ...], key: str, depth: int) -> str:
    """Rescue entries for one field of every element of an array of structs,
    read as an array column (element i gives key ``<key>[i].<names>``)."""
    values = array_expr + "".join(f".{_q(n)}" for n in names)
    v, i = f"v{depth}", f"i{depth}"
    element_key = f"concat({key}, '[', CAST({i} AS STRING), ']', {_lit('.' + '.'.join(names))})"
    entry = f"IF({v} IS NULL, NULL, named_struct('k', {element_key}, 'v', {_json_text_sql(v)}))"
    return f"coalesce(transform({values}, ({v}, {i}) -> {entry}), CAST(array() AS {_ENTRY_TYPE}))"


def _conform_value(
    expr: str, ft: T.DataType, ct: T.DataType, key: str, rescue: bool, whole: bool, depth: int = 0
) -> tuple[str, list[str]]:
    """(conformed value, rescue entry arrays) for one field, as SQL text.

    ``key`` is a SQL string expression for the field's dotted path.  ``whole``
    accepts a whole number where the contract has a DOUBLE (JSON values carry
    only a kind, and 12 and 12.0 are the same kind).
    """
    if same_type(ft, ct):
        return expr, []
    if whole and isinstance(ct, T.DoubleType) and isinstance(ft, (T.LongType, T.IntegerType)):
        return f"CAST({expr} AS DOUBLE)", []
    fs, cs = _struct_of(ft), _struct_of(ct)
    if fs is not None and cs is not None:
        fmap = {f.name: f for f in fs.fields}
        children: list[str] = []
        entries: list[str] = []
        for c in cs.fields:
            f = fmap.get(c.name)
            if f is None:
                children.append(f"{_lit(c.name)}, {_null(c.dataType)}")
                continue
            value, sub = _conform_value(
                f"{expr}.{_q(c.name)}", f.dataType, c.dataType, f"concat({key}, {_lit('.' + c.name)})",
                rescue, whole, depth,
            )
            children.append(f"{_lit(c.name)}, {value}")
            entries += sub
        if rescue:
            names = set(cs.fieldNames())
            for f in fs.fields:
                if f.name not in names:
                    entries.append(_entry(f"concat({key}, {_lit('.' + f.name)})", f"{expr}.{_q(f.name)}"))
        rebuilt = f"IF({expr} IS NULL, {_null(ct)}, named_struct({', '.join(children)}))"
        return rebuilt, entries
    if isinstance(ft, T.ArrayType) and isinstance(ct, T.ArrayType):
        fe, ce = ft.elementType, ct.elementType
        if isinstance(fe, (T.StructType, T.ArrayType)) and type(fe) is type(ce):
            x, i = f"x{depth}", f"i{depth}"
            inner, _ = _conform_value(x, fe, ce, "''", False, whole, depth + 1)
            value = f"transform({expr}, {x} -> {inner})"
            entries = []
            if rescue:
                points = _rescue_points(fe, ce, whole) if isinstance(fe, T.StructType) else None
                if points is not None:
                    entries = [_column_entries(expr, names, key, depth) for names in points]
                else:
                    element_key = f"concat({key}, '[', CAST({i} AS STRING), ']')"
                    _, sub = _conform_value(x, fe, ce, element_key, True, whole, depth + 1)
                    per_element = f"transform({expr}, ({x}, {i}) -> {_concat_entries(sub)})"
                    entries = [f"coalesce(flatten({per_element}), CAST(array() AS {_ENTRY_TYPE}))"] if sub else []
            return value, entries
    # A leaf of another type, or a shape the contract does not have: the
    # contract column is NULL and the original value is rescued whole.
    return _null(ct), ([_entry(key, expr)] if rescue else [])


def conform_sql(
    file_schema: T.StructType,
    contract: T.StructType,
    mode: str = RESCUE,
    rescue_column: str | None = RESCUE_COLUMN,
    whole_numbers_as_double: bool = False,
) -> tuple[list[str], str | None]:
    """SQL for the contract columns (aliased) and for the rescue entry array
    (NULL when nothing can be rescued).  Raises :class:`NewFieldsError` when
    the mode rejects fields the contract lacks."""
    if mode not in EVOLUTION_MODES:
        raise ValueError(f"unknown evolution mode {mode!r}")
    if mode in (FAIL_ON_NEW_COLUMNS, ADD_NEW_COLUMNS):
        widened = widen_contract(contract, file_schema) if mode == ADD_NEW_COLUMNS else None
        extra = new_field_paths(widened or file_schema, contract)
        if extra:
            raise NewFieldsError(extra, widened)
    rescue = mode != NONE and rescue_column is not None
    fmap = {f.name: f for f in file_schema.fields}
    cols: list[str] = []
    entries: list[str] = []
    for c in contract.fields:
        f = fmap.get(c.name)
        if f is None:
            cols.append(f"{_null(c.dataType)} AS {_q(c.name)}")
            continue
        value, sub = _conform_value(_q(c.name), f.dataType, c.dataType, _lit(c.name), rescue, whole_numbers_as_double)
        cols.append(f"{value} AS {_q(c.name)}")
        entries += sub
    if rescue:
        names = set(contract.fieldNames())
        for f in file_schema.fields:
            if f.name not in names:
                entries.append(_entry(_lit(f.name), _q(f.name)))
    present = f"filter({_concat_entries(entries)}, e -> e IS NOT NULL)" if rescue and entries else None
    return cols, present


def conform_columns(
    file_schema: T.StructType,
    contract: T.StructType,
    mode: str = RESCUE,
    rescue_column: str | None = RESCUE_COLUMN,
    whole_numbers_as_double: bool = False,
) -> list[Column]:
    """The select list that turns rows of ``file_schema`` into the contract
    layout, plus the rescue column when one is named.

    ``whole_numbers_as_double`` accepts a BIGINT where the contract has a
    DOUBLE, for sources such as JSON whose values carry only a kind.
    """
    cols, present = conform_sql(file_schema, contract, mode, rescue_column, whole_numbers_as_double)
    out = [F.expr(c) for c in cols]
    if rescue_column is not None:
        if present is not None:
            out.append(json_object(F.expr(present)).alias(rescue_column))
        else:
            out.append(F.lit(None).cast("string").alias(rescue_column))
    return out


def conform(
    df: DataFrame,
    contract: T.StructType,
    mode: str = RESCUE,
    rescue_column: str | None = RESCUE_COLUMN,
    whole_numbers_as_double: bool = False,
) -> DataFrame:
    """Rows of ``df`` in the contract layout, drift rescued per ``mode``.

    ``rescue`` keeps drifted values in the rescue column; ``none`` drops them
    and leaves the rescue column NULL; ``failOnNewColumns`` raises
    :class:`NewFieldsError` when ``df`` has a field the contract lacks (type
    changes are still rescued); ``addNewColumns`` raises the same error but
    carries the widened contract, which the ingest stream stores before it
    stops so that the restarted stream reads the new fields.
    """
    return df.select(*conform_columns(df.schema, contract, mode, rescue_column, whole_numbers_as_double))
