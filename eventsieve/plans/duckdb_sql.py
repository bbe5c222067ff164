"""DuckDB SQL stating what several jobs return, over the same tables
registered as views under their own names.

The tests run these next to the Spark jobs and compare results.  The raw
rows are spelled out per feed: the conforming feed as is, the newer feed with
its new fields counted as drift, and the drifting feed with ``origin``,
``version`` and ``grand_total`` rescued (so ``source``, ``version`` and the
grand total read NULL).
"""

# The raw rows as flat columns plus the flags validation needs.
BRONZE_FLAT = """
WITH bronze AS (
  SELECT event_id, event_timestamp, event_type, source, version,
         payload."order".order_id AS order_id,
         payload."order".customer.customer_id AS customer_id,
         payload."order".totals.grand_total AS grand_total,
         payload IS NULL AS payload_null, payload."order" IS NULL AS order_null,
         FALSE AS drift
  FROM landed_events
  UNION ALL
  SELECT event_id, event_timestamp, event_type, source, version,
         payload."order".order_id, payload."order".customer.customer_id,
         payload."order".totals.grand_total,
         payload IS NULL, payload."order" IS NULL,
         coupon IS NOT NULL OR payload."order".gift_wrap IS NOT NULL
           OR coalesce(len(list_filter(payload."order".products, lambda p: p.gift IS NOT NULL)), 0) > 0
  FROM coupon_events
  UNION ALL
  SELECT event_id, event_timestamp, event_type, NULL, NULL,
         payload."order".order_id, payload."order".customer.customer_id, NULL,
         payload IS NULL, payload."order" IS NULL,
         origin IS NOT NULL OR version IS NOT NULL OR payload."order".totals.grand_total IS NOT NULL
  FROM retyped_events
), checked AS (
  SELECT *,
    CASE WHEN drift THEN 'schema drift detected (rescued data present)'
         WHEN order_null THEN 'payload.order is null'
         WHEN payload_null THEN 'payload is null'
         WHEN event_timestamp IS NULL THEN 'event_timestamp is null'
         WHEN event_type IS NULL THEN 'event_type is null'
         WHEN event_id IS NULL THEN 'event_id is null' END AS reason,
    coalesce(try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S'),
             try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%fZ'),
             try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS event_time
  FROM bronze
)
"""

ROUTED_TYPES = "('order', 'purchase', 'refund', 'product', 'shipment', 'return')"

OUTCOME_COUNTS = (
    BRONZE_FLAT
    + f"""
SELECT CASE WHEN reason IS NOT NULL THEN 'silver_bad_records'
            WHEN event_type IN {ROUTED_TYPES} THEN 'silver_event_' || event_type
            ELSE 'unrouted' END AS outcome,
       CASE WHEN reason IS NOT NULL THEN reason ELSE event_type END AS detail,
       count(*)::BIGINT AS n_rows
FROM checked GROUP BY ALL
"""
)

FLAG_VALID = (
    BRONZE_FLAT + "SELECT event_id, event_type, event_timestamp, reason IS NULL AS is_valid FROM checked"
)

FAILURE_REASON = (
    BRONZE_FLAT
    + "SELECT event_id, event_type, event_timestamp, reason AS _validation_error FROM checked"
)

RAW_EXPECTATION_COUNTS = (
    BRONZE_FLAT
    + """
SELECT rule_name, passed::BIGINT AS passed, (n - passed)::BIGINT AS failed FROM (
  SELECT 'valid_event_id' AS rule_name, count(event_id) AS passed, count(*) AS n FROM checked
  UNION ALL SELECT 'valid_event_type', count(event_type), count(*) FROM checked
  UNION ALL SELECT 'valid_event_timestamp', count(event_timestamp), count(*) FROM checked
  UNION ALL SELECT 'valid_payload', count(*) FILTER (WHERE NOT payload_null), count(*) FROM checked
  UNION ALL SELECT 'no_schema_drift', count(*) FILTER (WHERE NOT drift), count(*) FROM checked
)
"""
)

LANDING_ROW_COUNTS = """
SELECT 'landed_events' AS table_name, count(*)::BIGINT AS row_count FROM landed_events
UNION ALL SELECT 'coupon_events', count(*) FROM coupon_events
UNION ALL SELECT 'retyped_events', count(*) FROM retyped_events
UNION ALL SELECT 'prior_bronze', count(*) FROM prior_bronze
"""

DAILY_QUALITY = (
    BRONZE_FLAT
    + """
SELECT CAST(event_time AS DATE) AS event_day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_good,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS n_bad,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS bad_share
FROM checked GROUP BY 1
"""
)

BAD_RATE_BY_PRODUCER = (
    BRONZE_FLAT
    + """
SELECT source, version, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS n_bad,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS bad_share
FROM checked GROUP BY source, version
"""
)

QUARANTINE_REASON_COUNTS = (
    BRONZE_FLAT
    + """
SELECT reason AS _validation_error, event_type, count(*)::BIGINT AS n_rows
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""
)

UNROUTED_GOOD_TYPES = (
    BRONZE_FLAT
    + """
SELECT event_type, count(*)::BIGINT AS n_rows FROM checked
WHERE reason IS NULL AND event_type NOT IN (SELECT event_type FROM route_targets)
GROUP BY 1
"""
)

EVENT_TYPE_SPELLING = (
    BRONZE_FLAT
    + """
SELECT c.event_type, r.event_type AS normalized, count(*)::BIGINT AS n_rows
FROM checked c JOIN route_targets r
  ON lower(regexp_replace(c.event_type, '^\\s+|\\s+$', '', 'g')) = r.event_type
WHERE c.reason IS NULL AND c.event_type NOT IN (SELECT event_type FROM route_targets)
GROUP BY 1, 2
"""
)

ROUTED_DAILY_COUNTS = (
    BRONZE_FLAT
    + f"""
SELECT event_type, CAST(event_time AS DATE) AS event_day, count(*)::BIGINT AS n_rows,
       count(DISTINCT event_id)::BIGINT AS n_ids
FROM checked WHERE reason IS NULL AND event_type IN {ROUTED_TYPES} GROUP BY 1, 2
"""
)

CUSTOMER_ROUTED_COUNTS = (
    BRONZE_FLAT
    + f"""
SELECT customer_id, event_type, count(*)::BIGINT AS n_rows, sum(grand_total) AS grand_total_sum
FROM checked WHERE reason IS NULL AND event_type IN {ROUTED_TYPES} GROUP BY 1, 2
"""
)

REQUIRE_COLUMNS = """
SELECT event_id, event_type,
       event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
         AND payload IS NOT NULL AS is_valid,
       CASE WHEN payload IS NULL THEN 'payload is null'
            WHEN event_timestamp IS NULL THEN 'event_timestamp is null'
            WHEN event_type IS NULL THEN 'event_type is null'
            WHEN event_id IS NULL THEN 'event_id is null' END AS _validation_error
FROM landed_events
"""

REQUIRE_NESTED_PATHS = """
SELECT event_id, event_type, payload."order" IS NOT NULL AS is_valid,
       CASE WHEN payload."order" IS NULL THEN 'payload.order is null' END AS _validation_error
FROM landed_events
"""

REQUIRE_COLUMN_PRESENT = """
SELECT event_id, event_type, FALSE AS is_valid,
       CASE WHEN event_id IS NULL THEN 'event_id is null' ELSE 'source is missing' END AS _validation_error
FROM retyped_events
"""

DRIFT = "'schema drift detected (rescued data present)'"

REQUIRE_NO_DRIFT = f"""
SELECT 'prior_bronze' AS table_name, event_id, event_type, _rescued_data IS NULL AS is_valid,
       CASE WHEN _rescued_data IS NOT NULL THEN {DRIFT} END AS _validation_error
FROM prior_bronze
UNION ALL
SELECT 'landed_events', event_id, event_type, TRUE, NULL FROM landed_events
"""

VALIDATE_CUSTOM_RULES = f"""
SELECT event_id, event_type, FALSE AS is_valid,
       CASE WHEN _rescued_data IS NOT NULL THEN {DRIFT}
            WHEN payload."order".customer.customer_id IS NULL
              THEN 'payload.order.customer.customer_id is null'
            WHEN event_id IS NULL THEN 'event_id is null'
            ELSE 'payload.order.coupon is missing' END AS _validation_error
FROM prior_bronze
"""

VALIDATE_FLAT_EVENTS = """
SELECT event_id, ts, event_type,
       event_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL AS is_valid,
       CASE WHEN user_id IS NULL THEN 'user_id is null'
            WHEN event_type IS NULL THEN 'event_type is null'
            WHEN ts IS NULL THEN 'ts is null'
            WHEN event_id IS NULL THEN 'event_id is null' END AS _validation_error
FROM events
"""

_FLAT = """event_id, event_timestamp, event_type, source, version,
  payload."order".order_id AS order_id, payload."order".customer.customer_id AS customer_id,
  payload."order".totals.grand_total AS grand_total"""

READ_WITH_CONTRACT = f"SELECT {_FLAT} FROM landed_events UNION ALL SELECT {_FLAT} FROM coupon_events"

TABLE_SCAN = f"SELECT {_FLAT} FROM landed_events"

REDELIVERED_ROWS = """
SELECT 'landed_events' AS table_name, count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_events))::BIGINT AS n_distinct,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_events)))::BIGINT AS n_copies
FROM landed_events
UNION ALL
SELECT 'coupon_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM coupon_events)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupon_events)) FROM coupon_events
UNION ALL
SELECT 'retyped_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM retyped_events)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retyped_events)) FROM retyped_events
UNION ALL
SELECT 'prior_bronze', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM prior_bronze)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prior_bronze)) FROM prior_bronze
"""

TABLE_ROW_COUNTS = (
    BRONZE_FLAT
    + """
SELECT 'bronze_raw_events' AS table_name, count(*)::BIGINT AS row_count FROM checked
UNION ALL SELECT 'silver_good_records', count(*) FILTER (WHERE reason IS NULL) FROM checked
UNION ALL SELECT 'silver_bad_records', count(*) FILTER (WHERE reason IS NOT NULL) FROM checked
UNION ALL SELECT r.table_name, count(c.event_type) FROM route_targets r
  LEFT JOIN checked c ON c.event_type = r.event_type AND c.reason IS NULL GROUP BY r.table_name
"""
)

RECONCILE_LAYERS = (
    BRONZE_FLAT
    + """
SELECT 'raw=good+bad' AS check_name, count(*)::BIGINT AS left_count, count(*)::BIGINT AS right_count,
       TRUE AS ok FROM checked
UNION ALL SELECT 'good=routed+unrouted', count(*) FILTER (WHERE reason IS NULL),
       count(*) FILTER (WHERE reason IS NULL), TRUE FROM checked
UNION ALL SELECT 'route_' || r.event_type, count(c.event_type), count(c.event_type), TRUE
  FROM route_targets r LEFT JOIN checked c ON c.event_type = r.event_type AND c.reason IS NULL
  GROUP BY r.event_type
"""
)

# Repeated event ids in the raw rows.  Rows of different feeds never coincide
# (each feed has its own orders), so variants are counted per feed and added.
DUPLICATE_EVENT_IDS = """
WITH per_feed AS (
  SELECT event_id, count(*) AS n, count(DISTINCT t) AS v FROM landed_events t GROUP BY event_id
  UNION ALL
  SELECT event_id, count(*), count(DISTINCT t) FROM coupon_events t GROUP BY event_id
  UNION ALL
  SELECT event_id, count(*), count(DISTINCT t) FROM retyped_events t GROUP BY event_id
)
SELECT event_id, sum(n)::BIGINT AS n_rows, sum(v)::BIGINT AS n_variants
FROM per_feed WHERE event_id IS NOT NULL GROUP BY event_id HAVING sum(n) >= 2
"""

# Keys of every rescue object: spelled out for the feeds, read from the text
# of the kept raw table.
RESCUED_KEY_INVENTORY = """
WITH keys AS (
  SELECT 'coupon' AS k FROM coupon_events WHERE coupon IS NOT NULL
  UNION ALL SELECT 'payload.order.gift_wrap' FROM coupon_events WHERE payload."order".gift_wrap IS NOT NULL
  UNION ALL
  SELECT unnest(list_filter(
           list_transform(generate_series(1, len(payload."order".products)),
             lambda i: CASE WHEN payload."order".products[i].gift IS NOT NULL
                            THEN 'payload.order.products[' || (i - 1) || '].gift' END),
           lambda x: x IS NOT NULL))
  FROM coupon_events WHERE payload."order".products IS NOT NULL
  UNION ALL SELECT 'origin' FROM retyped_events WHERE origin IS NOT NULL
  UNION ALL SELECT 'version' FROM retyped_events WHERE version IS NOT NULL
  UNION ALL SELECT 'payload.order.totals.grand_total' FROM retyped_events
    WHERE payload."order".totals.grand_total IS NOT NULL
  UNION ALL
  SELECT unnest(list_distinct(json_keys(_rescued_data))) FROM prior_bronze
  WHERE json_valid(_rescued_data) AND json_type(_rescued_data) = 'OBJECT'
)
SELECT k AS rescued_key, count(*)::BIGINT AS n_rows FROM keys GROUP BY k
"""

RESCUED_VALUE_EXTRACT = """
SELECT event_id, event_timestamp, coupon FROM coupon_events WHERE coupon IS NOT NULL
UNION ALL
SELECT event_id, event_timestamp, json_extract_string(_rescued_data, '$.coupon') FROM prior_bronze
WHERE json_valid(_rescued_data) AND json_type(_rescued_data) = 'OBJECT'
  AND list_contains(json_keys(_rescued_data), 'coupon')
"""

ORDER_EVENTS = (
    BRONZE_FLAT
    + """
SELECT event_id, event_timestamp, event_type, source, version, order_id, customer_id, grand_total,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM checked WHERE reason IS NULL AND event_type = 'order'
"""
)

HOURLY_TYPE_COUNTS = (
    BRONZE_FLAT
    + """
SELECT date_trunc('hour', event_time)::TIMESTAMP AS window_start, event_type, count(*)::BIGINT AS n_rows
FROM checked WHERE reason IS NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""
)

EMAIL_SPELLINGS = """
WITH good AS (
  SELECT payload."order".customer.email AS email, payload."order".customer.customer_id AS customer_id
  FROM landed_events
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
    AND payload."order" IS NOT NULL
  UNION ALL
  SELECT payload."order".customer.email, payload."order".customer.customer_id FROM coupon_events
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
    AND payload."order" IS NOT NULL AND coupon IS NULL AND payload."order".gift_wrap IS NULL
    AND coalesce(len(list_filter(payload."order".products, lambda p: p.gift IS NOT NULL)), 0) = 0
  UNION ALL
  SELECT payload."order".customer.email, payload."order".customer.customer_id FROM retyped_events
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
    AND payload."order" IS NOT NULL AND origin IS NULL AND version IS NULL
    AND payload."order".totals.grand_total IS NULL
)
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email,
       count(DISTINCT email)::BIGINT AS n_spellings, count(DISTINCT customer_id)::BIGINT AS n_customers,
       count(*)::BIGINT AS n_rows
FROM good WHERE email IS NOT NULL GROUP BY 1
"""

GOOD_ROWS_PER_STORED_TYPE = (
    BRONZE_FLAT
    + """
SELECT event_type, count(*)::BIGINT AS n_rows FROM checked WHERE reason IS NULL GROUP BY event_type
"""
)

_FLAT_GOOD = """event_id, event_timestamp, event_type, source, version, order_id, customer_id, grand_total,
       CAST(NULL AS VARCHAR) AS _rescued_data"""

GOOD_EVENTS = BRONZE_FLAT + f"SELECT {_FLAT_GOOD} FROM checked WHERE reason IS NULL"

# Good events of each routed type, one statement per type.
EVENTS_OF_TYPE = {
    t: BRONZE_FLAT + f"SELECT {_FLAT_GOOD} FROM checked WHERE reason IS NULL AND event_type = '{t}'"
    for t in ("order", "purchase", "refund", "product", "shipment", "return")
}

ROUTED_EVENTS = (
    BRONZE_FLAT
    + """
SELECT r.table_name, c.event_id, c.event_timestamp, c.event_type, c.source, c.version, c.order_id,
       c.customer_id, c.grand_total, CAST(NULL AS VARCHAR) AS _rescued_data
FROM checked c JOIN route_targets r ON c.event_type = r.event_type WHERE c.reason IS NULL
"""
)
