"""Event contracts: the fixed schema that landing files are typed by.

A contract is an ordinary ``StructType``.  The retail event contract below is
the layout every producer is expected to send; anything a file carries beyond
it (new, renamed or retyped fields) is drift, handled by
:mod:`eventsieve.operators.drift`.

Contracts can also be kept as a field table (one row per dotted path with a
SQL type name and the contract version that introduced it), which lets a data
team grow the contract by adding rows instead of editing code.  See
:func:`contract_from_fields` and :func:`contract_to_fields`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# Name of the column that receives drifted values as a JSON object.
RESCUE_COLUMN = "_rescued_data"

# The retail event contract, field by field in schema order.  Dates and
# timestamps are kept as text, exactly as producers send them.
_ADDRESS = "STRUCT<city: STRING, country: STRING, state: STRING, street: STRING, zip_code: STRING>"
_PREFERENCES = (
    "STRUCT<newsletter_opted: BOOLEAN, preferred_category: STRING, "
    "preferred_language: STRING, sms_alerts: BOOLEAN>"
)
_PROFILE = f"STRUCT<age_group: STRING, gender: STRING, preferences: {_PREFERENCES}>"
_CUSTOMER = (
    f"STRUCT<addresses: ARRAY<{_ADDRESS}>, customer_id: STRING, email: STRING, "
    f"loyalty_tier: STRING, name: STRING, phone: STRING, profile: {_PROFILE}, segment: STRING>"
)
_DEVICE = "STRUCT<browser: STRING, device_type: STRING, os: STRING>"
_METADATA = (
    f"STRUCT<created_by: STRING, device_info: {_DEVICE}, ip_address: STRING, "
    "source_system: STRING>"
)
_CARD = "STRUCT<card_type: STRING, expiry: STRING, issuer_bank: STRING, last_four: STRING>"
_PAYMENT = (
    f"STRUCT<amount: DOUBLE, card_details: {_CARD}, currency: STRING, method: STRING, "
    "payment_id: STRING, status: STRING, transaction_ref: STRING>"
)
_ATTRIBUTES = (
    "STRUCT<brand: STRING, color: STRING, size: STRING, tags: ARRAY<STRING>, "
    "warranty_months: BIGINT>"
)
_PRODUCT = (
    f"STRUCT<attributes: {_ATTRIBUTES}, category: STRING, discount: DOUBLE, name: STRING, "
    "product_id: STRING, quantity: BIGINT, sku: STRING, tax: DOUBLE, unit_price: DOUBLE>"
)
_PROMOTION = (
    "STRUCT<applied_to: STRING, discount_amount: DOUBLE, promo_code: STRING, "
    "promo_id: STRING, promo_type: STRING>"
)
_DIMENSIONS = "STRUCT<height_cm: BIGINT, length_cm: BIGINT, width_cm: BIGINT>"
_PACKAGE = (
    f"STRUCT<dimensions: {_DIMENSIONS}, items: ARRAY<STRING>, package_id: STRING, "
    "weight_kg: DOUBLE>"
)
_SHIPMENT = (
    f"STRUCT<billing_address: {_ADDRESS}, carrier: STRING, estimated_delivery: STRING, "
    f"packages: ARRAY<{_PACKAGE}>, ship_date: STRING, shipment_id: STRING, "
    f"shipping_address: {_ADDRESS}, status: STRING, tracking_number: STRING, warehouse: STRING>"
)
_TOTALS = (
    "STRUCT<discount_total: DOUBLE, grand_total: DOUBLE, shipping_cost: DOUBLE, "
    "subtotal: DOUBLE, tax_total: DOUBLE>"
)
_ORDER = (
    f"STRUCT<channel: STRING, currency: STRING, customer: {_CUSTOMER}, metadata: {_METADATA}, "
    f"notes: STRING, order_date: STRING, order_id: STRING, payments: ARRAY<{_PAYMENT}>, "
    f"products: ARRAY<{_PRODUCT}>, promotions: ARRAY<{_PROMOTION}>, "
    f"shipments: ARRAY<{_SHIPMENT}>, status: STRING, store_id: STRING, totals: {_TOTALS}>"
)
RETAIL_EVENT_DDL = (
    "event_id STRING, event_timestamp STRING, event_type STRING, "
    f"payload STRUCT<order: {_ORDER}>, source STRING, version STRING"
)

# Defaults of the retail pipeline.
REQUIRED_COLUMNS = ("event_id", "event_type", "event_timestamp", "payload")
REQUIRED_PATHS = ("payload.order",)
EVENT_TYPES = ("order", "purchase", "refund", "product", "shipment", "return")
BRONZE_TABLE = "bronze_raw_events"
GOOD_TABLE = "silver_good_records"
BAD_TABLE = "silver_bad_records"
ROUTED_TABLE_PREFIX = "silver_event_"
# Named expectations guarding the good table and every routed table.
DEFAULT_EXPECTATIONS = {
    "valid_event_id": "event_id IS NOT NULL",
    "valid_event_type": "event_type IS NOT NULL",
    "valid_event_timestamp": "event_timestamp IS NOT NULL",
    "valid_payload": "payload IS NOT NULL",
    "no_schema_drift": "_rescued_data IS NULL",
}


def retail_event_contract() -> T.StructType:
    """The retail event contract without the rescue column."""
    return T.StructType.fromDDL(RETAIL_EVENT_DDL)


def with_rescue_column(contract: T.StructType, rescue_column: str = RESCUE_COLUMN) -> T.StructType:
    """The contract plus a trailing STRING rescue column (the raw table layout)."""
    if rescue_column in contract.fieldNames():
        return contract
    return T.StructType(contract.fields + [T.StructField(rescue_column, T.StringType(), True)])


# Leaf type names used in field tables, mapped to Spark types.
_LEAF_TYPES = {
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "BOOLEAN": T.BooleanType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def sql_type_name(dt: T.DataType) -> str:
    """SQL name of a type as field tables write it; structs show as STRUCT."""
    if isinstance(dt, T.StructType):
        return "STRUCT"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{sql_type_name(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{sql_type_name(dt.keyType)}, {sql_type_name(dt.valueType)}>"
    return dt.simpleString().upper()


def _split_path(path: str) -> list[tuple[str, bool]]:
    """Split 'a.b[].c' into [('a', False), ('b', True), ('c', False)]."""
    parts = []
    for seg in path.split("."):
        is_array = seg.endswith("[]")
        parts.append((seg[:-2] if is_array else seg, is_array))
    return parts


def contract_from_fields(rows: Iterable[tuple[str, str]]) -> T.StructType:
    """Build a contract from (path, data_type) pairs listed parents first.

    Paths are dotted, with ``[]`` after the name of an array of structs, as in
    ``payload.order.products[].sku``.  Struct-valued rows (``STRUCT`` or
    ``ARRAY<STRUCT>``) open a level; leaves carry a type name.  Field order
    follows the order of the rows.
    """
    root: dict = {}

    def node_for(parts: list[tuple[str, bool]]) -> dict:
        node = root
        for name, _ in parts:
            node = node[name]["children"]
        return node

    for path, data_type in rows:
        parts = _split_path(path)
        parent = node_for(parts[:-1])
        name = parts[-1][0]
        dt = data_type.strip().upper()
        if dt in ("STRUCT", "ARRAY<STRUCT>"):
            parent[name] = {"kind": dt, "children": {}}
        elif dt in _LEAF_TYPES:
            parent[name] = {"kind": "LEAF", "type": _LEAF_TYPES[dt]}
        else:
            parent[name] = {"kind": "LEAF", "type": T._parse_datatype_string(dt)}

    def build(node: dict) -> T.StructType:
        fields = []
        for name, spec in node.items():
            if spec["kind"] == "LEAF":
                fields.append(T.StructField(name, spec["type"], True))
            elif spec["kind"] == "STRUCT":
                fields.append(T.StructField(name, build(spec["children"]), True))
            else:
                fields.append(T.StructField(name, T.ArrayType(build(spec["children"]), True), True))
        return T.StructType(fields)

    return build(root)


def contract_to_fields(contract: T.StructType) -> list[tuple[str, str, int]]:
    """List (path, data_type, array_depth) for every struct, array and leaf."""
    out: list[tuple[str, str, int]] = []

    def walk(st: T.StructType, prefix: str, depth: int) -> None:
        for f in st.fields:
            path = f"{prefix}{f.name}"
            dt = f.dataType
            if isinstance(dt, T.StructType):
                out.append((path, "STRUCT", depth))
                walk(dt, path + ".", depth)
            elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
                out.append((path, "ARRAY<STRUCT>", depth))
                walk(dt.elementType, path + "[].", depth + 1)
            else:
                out.append((path, sql_type_name(dt), depth))

    walk(contract, "", 0)
    return out


def load_contract_table(fields_df, max_version: int | None = None, max_rows: int = 100_000) -> T.StructType:
    """Build a contract from a field table with columns path, data_type, since_version.

    The field table is configuration (one row per contract field), so it is
    small by construction; ``max_rows`` guards against pointing this at data.
    """
    from pyspark.sql import functions as F

    df = fields_df
    if max_version is not None:
        df = df.filter(F.col("since_version") <= max_version)
    rows = df.select("field_id", "path", "data_type").orderBy("field_id").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"contract field table has more than {max_rows} rows")
    return contract_from_fields((r["path"], r["data_type"]) for r in rows)
