"""Column expressions that render values as JSON text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# to_json of a one-field struct named v reads {"v":<value>}; the value's own
# JSON text is what lies between this prefix and the closing brace.
_WRAP_PREFIX_LEN = len('{"v":')

# Times keep their microseconds, so a value can be restored from its text.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_text(value: Column) -> Column:
    """JSON text of any value: a string is quoted and escaped, a number stays a
    number, a struct becomes an object.  NULL stays NULL."""
    wrapped = F.to_json(F.struct(value.alias("v")), JSON_OPTIONS)
    inner = F.substring(wrapped, _WRAP_PREFIX_LEN + 1, 1 << 30)
    text = F.regexp_replace(inner, r"\}$", "")
    return F.when(value.isNotNull(), text)


def json_object(entries: Column) -> Column:
    """Render an array of struct<k: string, v: string (JSON text)> as one JSON
    object with keys sorted; NULL when the array is empty or NULL."""
    sorted_entries = F.array_sort(entries)
    members = F.transform(
        sorted_entries,
        lambda e: F.concat(json_text(e["k"]), F.lit(":"), e["v"]),
    )
    body = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return F.when(F.coalesce(F.size(entries), F.lit(0)) > 0, body)
