"""Putting rescued values back where they belong, once their drift is understood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.sources.contract import RESCUE_COLUMN

GRAND_TOTAL = "payload.order.totals.grand_total"
#: A number as text, with a point or a comma before its decimals.
NUMBER = r"^-?[0-9]+([.,][0-9]+)?\z"


def restore_known_fields(events: DataFrame) -> DataFrame:
    """Move what the drifting producers sent into the contract's columns.

    ``coupon`` goes to its column, ``origin`` to ``source``, a numeric
    ``version`` to its text, and a grand total sent as text to its number if it
    is one.  All other rescued values stay, and the rescue column is NULL when
    none is left.  Rows whose rescue column is no JSON object stay as they are.
    """
    entries = F.from_json(RESCUE_COLUMN, "map<string, variant>")
    text = lambda path: F.try_variant_get(F.try_element_at(entries, F.lit(path)), "$", "string")
    total = F.when(text(GRAND_TOTAL).rlike(NUMBER), F.replace(text(GRAND_TOTAL), F.lit(","), F.lit(".")).cast("double"))

    def moves(path: Column) -> Column:
        return path.isin("coupon", "origin", "version") | ((path == GRAND_TOTAL) & total.isNotNull())

    left = F.map_filter(entries, lambda path, _: ~moves(path))
    payload = F.col("payload").withField(GRAND_TOTAL.removeprefix("payload."), total)
    return events.withColumns(
        {
            "coupon": F.coalesce(text("coupon"), "coupon"),
            "source": F.coalesce(text("origin"), "source"),
            "version": F.coalesce(text("version"), "version"),
            "payload": F.when(total.isNotNull(), payload).otherwise(F.col("payload")),
            RESCUE_COLUMN: F.when(entries.isNull(), F.col(RESCUE_COLUMN)).when(F.size(left) > 0, F.to_json(left)),
        }
    )
