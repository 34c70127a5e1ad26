"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant computes the same rows as the job of the same name in
:mod:`docshift.jobs`, over the tables registered as views under their own names
(``shop_orders``, ``order_items``, ``order_documents``, ``source_changes``,
``catalog_columns``).  The tests run both and compare the rows as multisets.
Jobs whose result leaves a choice open (which copy of a repeated key is kept)
or that write new table states have no entry.
"""

from __future__ import annotations

from docshift.jobs import DEFAULT_WATERMARK
from docshift.mapping import ORDER_RULE_MESSAGES

_ITEM_COLS = "order_item_id, order_id, line_number, sku, quantity, unit_price, updated_at, is_deleted"
_ORDER_COLS = (
    "order_id, customer_id, customer_first_name, customer_last_name, customer_email, order_status, "
    "ordered_at, updated_at, is_deleted"
)
_LINE = "CAST(i.quantity AS DECIMAL(38,0)) * i.unit_price"

NULL_ITEM_VALUES_SQL = f"""
SELECT {_ITEM_COLS} FROM order_items
WHERE order_item_id IS NULL OR order_id IS NULL OR line_number IS NULL OR sku IS NULL
   OR quantity IS NULL OR unit_price IS NULL OR updated_at IS NULL OR is_deleted IS NULL
"""

DUPLICATE_BUSINESS_KEYS_SQL = """
SELECT order_id, line_number, count(*) AS copies FROM order_items
WHERE order_id IS NOT NULL AND line_number IS NOT NULL
GROUP BY order_id, line_number HAVING count(*) > 1
"""

INVALID_ITEM_VALUES_SQL = """
SELECT order_item_id, is_deleted,
       coalesce(quantity <= 0, TRUE) AS bad_quantity,
       coalesce(unit_price < 0, TRUE) AS bad_price
FROM order_items
WHERE coalesce(quantity <= 0, TRUE) OR coalesce(unit_price < 0, TRUE)
"""

ORPHAN_ITEMS_SQL = """
SELECT i.order_item_id, i.order_id, i.is_deleted FROM order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

ORDERS_WITHOUT_ACTIVE_ITEMS_SQL = """
SELECT DISTINCT o.order_id FROM shop_orders o
WHERE o.is_deleted = FALSE
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id AND i.is_deleted = FALSE)
"""

DELETED_ORDER_KEYS_SQL = "SELECT DISTINCT order_id FROM shop_orders WHERE is_deleted AND order_id IS NOT NULL"

DELETED_ITEM_KEYS_SQL = (
    "SELECT DISTINCT order_item_id FROM order_items WHERE is_deleted AND order_item_id IS NOT NULL"
)

ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL = f"""
SELECT {_ITEM_COLS} FROM order_items i
WHERE i.is_deleted = FALSE
  AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id AND o.is_deleted = FALSE)
"""

SOURCE_COUNTS_SQL = f"""
SELECT
  (SELECT count(*) FROM shop_orders) AS order_rows,
  (SELECT count(*) FROM shop_orders WHERE is_deleted = FALSE) AS active_orders,
  (SELECT count(*) FROM shop_orders WHERE is_deleted) AS deleted_orders,
  (SELECT count(*) FROM order_items) AS item_rows,
  (SELECT count(*) FROM ({ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL})) AS active_items,
  (SELECT count(*) FROM order_items WHERE is_deleted) AS deleted_items
"""

ITEM_LINE_TOTALS_SQL = f"""
WITH r AS ({ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL}),
t AS (
  SELECT i.order_item_id, i.order_id, i.line_number, i.unit_price,
         CASE WHEN abs({_LINE}) < 1e20 THEN CAST({_LINE} AS DECIMAL(22,2)) END AS line_total
  FROM r i
)
SELECT order_item_id, order_id, line_number, unit_price, line_total,
       CAST(unit_price AS VARCHAR) AS unit_price_text, CAST(line_total AS VARCHAR) AS line_total_text
FROM t
"""

MONEY_OVERFLOW_SQL = f"""
WITH r AS ({ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL}),
t AS (
  SELECT i.order_id, CASE WHEN abs({_LINE}) < 1e20 THEN {_LINE} END AS line
  FROM r i
),
g AS (
  SELECT order_id, count(*) FILTER (WHERE line IS NULL) AS line_overflows, sum(line) AS s
  FROM t GROUP BY order_id
)
SELECT order_id, line_overflows,
       CASE WHEN line_overflows = 0 AND abs(s) < 1e36 THEN CAST(s AS DECIMAL(38,2)) END AS order_total,
       NOT (line_overflows = 0 AND abs(s) < 1e36) AS overflow
FROM g
"""

ASSERT_METRICS_SQL = f"""
WITH active_items AS (SELECT * FROM order_items WHERE is_deleted = FALSE),
relevant AS ({ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL})
SELECT 'order_rows' AS metric, CAST(count(*) AS DECIMAL(38,2)) AS value FROM shop_orders
UNION ALL SELECT 'active_orders', count(*) FROM shop_orders WHERE is_deleted = FALSE
UNION ALL SELECT 'item_rows', count(*) FROM order_items
UNION ALL SELECT 'active_items', count(*) FROM relevant
UNION ALL SELECT 'orphan_items', count(*) FROM active_items i
  WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'duplicate_business_keys', count(*) FROM (
  SELECT order_id, line_number FROM active_items
  WHERE order_id IS NOT NULL AND line_number IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'invalid_quantity', count(*) FROM active_items WHERE coalesce(quantity <= 0, TRUE)
UNION ALL SELECT 'invalid_price', count(*) FROM active_items WHERE coalesce(unit_price < 0, TRUE)
UNION ALL SELECT 'grand_total', CAST(coalesce(sum({_LINE}), 0) AS DECIMAL(38,2)) FROM relevant i
"""

_RULE_VALUES = ", ".join(f"({i + 1}, '{m}')" for i, m in enumerate(ORDER_RULE_MESSAGES))

QUALITY_GATE_SQL = f"""
WITH ao AS (SELECT * FROM shop_orders WHERE is_deleted = FALSE),
ai AS (SELECT * FROM order_items WHERE is_deleted = FALSE),
rel AS (SELECT i.* FROM ai i WHERE EXISTS (SELECT 1 FROM ao o WHERE o.order_id = i.order_id)),
lines AS (SELECT order_id, CASE WHEN abs({_LINE}) < 1e20 THEN {_LINE} END AS line FROM rel i),
totals AS (
  SELECT order_id, sum(line) AS s, count(line) AS n FROM lines GROUP BY order_id
),
counts AS (
  SELECT 1 AS position, (SELECT count(*) FROM shop_orders WHERE is_deleted IS NULL) AS violations
  UNION ALL SELECT 2, (SELECT count(*) FROM order_items WHERE is_deleted IS NULL)
  UNION ALL SELECT 3, (SELECT count(*) FROM ao WHERE order_id IS NULL)
  UNION ALL SELECT 4, (SELECT count(*) FROM (SELECT order_id FROM ao GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 5, (SELECT count(*) FROM ai WHERE order_item_id IS NULL)
  UNION ALL SELECT 6, (SELECT count(*) FROM (SELECT order_item_id FROM ai GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 7, (SELECT count(*) FROM ai WHERE order_id IS NULL OR line_number IS NULL)
  UNION ALL SELECT 8, (SELECT count(*) FROM (SELECT order_id, line_number FROM ai GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 9, (SELECT count(*) FROM ai i
      WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
  UNION ALL SELECT 10, (SELECT count(*) FROM ai WHERE coalesce(quantity <= 0, TRUE))
  UNION ALL SELECT 11, (SELECT count(*) FROM ai WHERE coalesce(unit_price < 0, TRUE))
  UNION ALL SELECT 12, (SELECT count(*) FROM ao WHERE customer_id IS NULL OR customer_first_name IS NULL
      OR customer_last_name IS NULL OR customer_email IS NULL OR order_status IS NULL
      OR ordered_at IS NULL OR updated_at IS NULL)
  UNION ALL SELECT 13, (SELECT count(*) FROM ai WHERE sku IS NULL OR updated_at IS NULL)
  UNION ALL SELECT 14, (SELECT count(*) FROM ao o
      WHERE o.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM ai i WHERE i.order_id = o.order_id))
  UNION ALL SELECT 15, (SELECT count(*) FROM lines WHERE line IS NULL)
  UNION ALL SELECT 16, (SELECT count(*) FROM totals WHERE n = 0 OR abs(s) >= 1e36)
),
rules AS (SELECT * FROM (VALUES {_RULE_VALUES}) AS r(position, rule))
SELECT CAST(r.position AS INTEGER) AS position, r.rule, CAST(c.violations AS BIGINT) AS violations,
       coalesce(r.position = (SELECT min(position) FROM counts WHERE violations > 0), FALSE) AS first_failure
FROM rules r JOIN counts c USING (position)
"""

_UTC = "strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')"

NORMALIZED_ORDERS_SQL = f"""
SELECT order_id AS _id,
       {{'id': customer_id,
        'name': concat_ws(' ', trim(customer_first_name, ' '), trim(customer_last_name, ' ')),
        'email': lower(trim(customer_email, ' '))}} AS customer,
       {_UTC.format(col='ordered_at')} AS orderedAt,
       {_UTC.format(col='updated_at')} AS updatedAt,
       upper(trim(order_status, ' ')) AS status,
       {{'source': 'postgresql', 'mode': 'snapshot'}} AS migration
FROM shop_orders WHERE is_deleted = FALSE
"""

TARGET_COUNTS_SQL = """
SELECT count(*) AS documents, CAST(coalesce(sum(coalesce(len(items), 0)), 0) AS BIGINT) AS embedded_items
FROM order_documents
"""

TARGET_ITEM_IDS_SQL = """
SELECT DISTINCT item_id FROM (SELECT unnest(items).id AS item_id FROM order_documents) WHERE item_id IS NOT NULL
"""

MISSING_TARGET_KEYS_SQL = """
SELECT DISTINCT order_id FROM shop_orders
WHERE is_deleted = FALSE AND order_id NOT IN (SELECT _id FROM order_documents WHERE _id IS NOT NULL)
"""

STALE_TARGET_KEYS_SQL = """
SELECT DISTINCT _id FROM order_documents d
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d._id AND o.is_deleted = FALSE)
"""

DELETED_ORDERS_IN_TARGET_SQL = f"""
SELECT DISTINCT _id FROM order_documents WHERE _id IN ({DELETED_ORDER_KEYS_SQL})
"""

DELETED_ITEMS_IN_TARGET_SQL = f"""
SELECT item_id FROM ({TARGET_ITEM_IDS_SQL}) WHERE item_id IN ({DELETED_ITEM_KEYS_SQL})
"""

KEY_ALIGNMENT_SQL = """
WITH s AS (SELECT DISTINCT order_id AS k FROM shop_orders WHERE is_deleted = FALSE),
t AS (SELECT DISTINCT _id AS k FROM order_documents)
SELECT coalesce(s.k, t.k) AS order_id,
       CASE WHEN s.k IS NOT NULL AND t.k IS NOT NULL THEN 'matched'
            WHEN s.k IS NOT NULL THEN 'missing' ELSE 'stale' END AS state
FROM s FULL OUTER JOIN t ON s.k = t.k
"""

DUPLICATE_KEY_COUNTS_SQL = """
SELECT
  CAST((SELECT coalesce(sum(n - 1), 0)
        FROM (SELECT count(*) AS n FROM shop_orders WHERE is_deleted = FALSE GROUP BY order_id)) AS BIGINT)
    AS duplicate_source_key,
  CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM order_documents GROUP BY _id)) AS BIGINT)
    AS duplicate_target_key
"""

EXTRACT_INTEGRITY_SQL = f"""
WITH rel AS ({ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL})
SELECT
  (SELECT count(*) FROM shop_orders WHERE is_deleted = FALSE) AS declared_orders,
  (SELECT count(*) FROM rel) AS declared_items,
  (SELECT count(*) FROM ({DELETED_ORDER_KEYS_SQL})) AS declared_deleted_orders,
  (SELECT count(*) FROM ({DELETED_ITEM_KEYS_SQL})) AS declared_deleted_items,
  (SELECT count(*) FROM shop_orders WHERE is_deleted = FALSE) AS extracted_orders,
  (SELECT count(*) FROM rel i JOIN shop_orders o ON o.order_id = i.order_id AND o.is_deleted = FALSE) AS extracted_items,
  (SELECT count(*) FROM rel) <> (SELECT count(*) FROM rel i JOIN shop_orders o
      ON o.order_id = i.order_id AND o.is_deleted = FALSE) AS boundary_error
"""

CHANGE_FEED_DEDUP_SQL = """
SELECT change_id, commit_ts, source_table, op, row_key, order_row, item_row
FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM source_changes) WHERE rn = 1
"""

LATEST_CHANGE_PER_KEY_SQL = """
SELECT source_table, row_key,
       max(change_id) AS change_id,
       arg_max(op, change_id) AS op,
       arg_max(commit_ts, change_id) AS commit_ts,
       count(DISTINCT change_id) AS changes
FROM source_changes GROUP BY source_table, row_key
"""


def _apply_sql(table: str, source_table: str, key: str, image: str, cols: str) -> str:
    return f"""
WITH last AS (
  SELECT row_key, arg_max(op, change_id) AS op, arg_max({image}, change_id) AS img
  FROM source_changes WHERE source_table = '{source_table}' GROUP BY row_key
)
SELECT {cols} FROM {table} WHERE {key} IS NULL OR {key} NOT IN (SELECT row_key FROM last)
UNION ALL
SELECT img.* FROM last WHERE op IN ('insert', 'update')
"""


APPLY_ORDER_CHANGES_SQL = _apply_sql("shop_orders", "orders", "order_id", "order_row", _ORDER_COLS)
APPLY_ITEM_CHANGES_SQL = _apply_sql("order_items", "order_items", "order_item_id", "item_row", _ITEM_COLS)

UPSERT_ORDER_ROWS_SQL = f"""
WITH batch AS (
  SELECT row_key, arg_max(order_row, change_id) AS img FROM source_changes
  WHERE source_table = 'orders' AND op IN ('insert', 'update') GROUP BY row_key
)
SELECT {_ORDER_COLS} FROM shop_orders
WHERE order_id IS NULL OR order_id NOT IN (SELECT img.order_id FROM batch WHERE img.order_id IS NOT NULL)
UNION ALL SELECT img.* FROM batch
"""

SET_ORDERS_DELETED_SQL = f"""
WITH batch AS (
  SELECT row_key, arg_max(order_row, change_id) AS img FROM source_changes
  WHERE source_table = 'orders' AND op = 'update' AND order_row.is_deleted IS NOT NULL GROUP BY row_key
)
SELECT o.order_id, o.customer_id, o.customer_first_name, o.customer_last_name, o.customer_email,
       o.order_status, o.ordered_at,
       CASE WHEN b.row_key IS NOT NULL THEN b.img.updated_at ELSE o.updated_at END AS updated_at,
       CASE WHEN b.row_key IS NOT NULL THEN b.img.is_deleted ELSE o.is_deleted END AS is_deleted
FROM shop_orders o LEFT JOIN batch b ON b.img.order_id = o.order_id
"""

UPDATE_ORDERS_BY_KEY_SQL = """
WITH batch AS (
  SELECT row_key, arg_max(order_row, change_id) AS img FROM source_changes
  WHERE source_table = 'orders' AND op = 'update' GROUP BY row_key
)
SELECT o.order_id, o.customer_id, o.customer_first_name, o.customer_last_name, o.customer_email,
       CASE WHEN b.row_key IS NOT NULL AND o.is_deleted = FALSE THEN b.img.order_status ELSE o.order_status END
         AS order_status,
       o.ordered_at,
       CASE WHEN b.row_key IS NOT NULL AND o.is_deleted = FALSE THEN b.img.updated_at ELSE o.updated_at END
         AS updated_at,
       o.is_deleted
FROM shop_orders o LEFT JOIN batch b ON b.img.order_id = o.order_id
"""

INCREMENTAL_CHANGED_ORDERS_SQL = f"""
WITH touched AS (
  SELECT order_id FROM shop_orders WHERE updated_at > TIMESTAMPTZ '{DEFAULT_WATERMARK}'
  UNION SELECT order_id FROM order_items WHERE updated_at > TIMESTAMPTZ '{DEFAULT_WATERMARK}'
)
SELECT DISTINCT t.order_id,
       CASE WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = t.order_id AND o.is_deleted = FALSE)
            THEN 'upsert' ELSE 'remove' END AS action
FROM touched t WHERE t.order_id IS NOT NULL
"""

SCHEMA_CONTRACT_CHECK_SQL = """
WITH expected(table_name, cols) AS (VALUES
  ('orders', 'order_id:bigint,customer_id:bigint,customer_first_name:string,customer_last_name:string,'
             || 'customer_email:string,order_status:string,ordered_at:timestamp,updated_at:timestamp,is_deleted:boolean'),
  ('order_items', 'order_item_id:bigint,order_id:bigint,line_number:int,sku:string,quantity:int,'
                  || 'unit_price:decimal(12,2),updated_at:timestamp,is_deleted:boolean')
),
cols AS (SELECT DISTINCT ON (crawl_id, table_name, column_position) * FROM catalog_columns),
found AS (
  SELECT crawl_id, table_name,
         string_agg(column_name || ':' || data_type, ',' ORDER BY column_position) AS cols
  FROM cols GROUP BY crawl_id, table_name
),
crawls AS (SELECT crawl_id, min(crawled_at) AS crawled_at FROM catalog_columns GROUP BY crawl_id),
per AS (
  SELECT f.crawl_id,
         count(*) FILTER (WHERE e.table_name IS NULL) AS extra_tables,
         count(*) FILTER (WHERE e.table_name IS NOT NULL AND e.cols <> f.cols) AS changed_tables,
         count(*) FILTER (WHERE e.table_name IS NOT NULL) AS present
  FROM found f LEFT JOIN expected e USING (table_name) GROUP BY f.crawl_id
)
SELECT c.crawl_id, c.crawled_at,
       (2 - coalesce(p.present, 0) = 0 AND coalesce(p.extra_tables, 0) = 0 AND coalesce(p.changed_tables, 0) = 0)
         AS accepted,
       CAST(2 - coalesce(p.present, 0) AS INTEGER) AS missing_tables,
       CAST(coalesce(p.extra_tables, 0) AS INTEGER) AS extra_tables,
       CAST(coalesce(p.changed_tables, 0) AS INTEGER) AS changed_tables
FROM crawls c LEFT JOIN per p USING (crawl_id)
"""

INSPECT_DOCUMENTS_SQL = """
SELECT _id, customer.email AS email, CASE WHEN items IS NULL THEN NULL ELSE [x.lineNumber FOR x IN items] END
       AS line_numbers
FROM order_documents
WHERE _id IN (SELECT row_key FROM source_changes WHERE source_table = 'orders')
"""

APPEND_ITEM_BATCH_SQL = """
WITH batch AS (
  SELECT item_row.order_item_id AS order_item_id, item_row.order_id AS order_id,
         item_row.line_number AS line_number, item_row.sku AS sku, item_row.quantity AS quantity,
         item_row.unit_price AS unit_price, item_row.updated_at AS updated_at
  FROM (SELECT DISTINCT ON (change_id) * FROM source_changes)
  WHERE source_table = 'order_items' AND op = 'insert'
),
key_counts AS (SELECT order_item_id, count(*) AS n FROM batch GROUP BY 1),
line_counts AS (SELECT order_id, line_number, count(*) AS n FROM batch GROUP BY 1, 2)
SELECT 'primary key' AS "constraint", count(*) FILTER (WHERE b.order_item_id IS NULL
         OR b.order_item_id IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)
         OR (SELECT n FROM key_counts k WHERE k.order_item_id = b.order_item_id) > 1) AS violations FROM batch b
UNION ALL SELECT 'unique line', count(*) FILTER (WHERE b.order_id IS NOT NULL AND b.line_number IS NOT NULL AND (
         EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = b.order_id AND i.line_number = b.line_number)
         OR (SELECT n FROM line_counts l WHERE l.order_id = b.order_id AND l.line_number = b.line_number) > 1))
  FROM batch b
UNION ALL SELECT 'foreign key', count(*) FILTER (WHERE b.order_id IS NULL
         OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = b.order_id)) FROM batch b
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE coalesce(quantity <= 0, TRUE)) FROM batch
UNION ALL SELECT 'price', count(*) FILTER (WHERE coalesce(unit_price < 0, TRUE)) FROM batch
UNION ALL SELECT 'not null', count(*) FILTER (WHERE sku IS NULL OR line_number IS NULL OR updated_at IS NULL) FROM batch
"""

_ITEM_ORDER = "i.line_number ASC NULLS LAST, i.order_item_id ASC NULLS LAST"

NESTED_ITEMS_SQL = f"""
WITH r AS ({ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL})
SELECT i.order_id,
       list({{'id': i.order_item_id, 'lineNumber': i.line_number, 'sku': trim(i.sku, ' '),
             'quantity': i.quantity, 'unitPrice': i.unit_price,
             'lineTotal': CASE WHEN abs({_LINE}) < 1e20 THEN CAST({_LINE} AS DECIMAL(22,2)) END}}
            ORDER BY {_ITEM_ORDER}) AS items,
       CASE WHEN count(*) FILTER (WHERE abs({_LINE}) >= 1e20) = 0 AND abs(sum({_LINE})) < 1e36
            THEN CAST(sum({_LINE}) AS DECIMAL(38,2)) END AS order_total
FROM r i GROUP BY i.order_id
"""

EXPECTED_DOCUMENTS_SQL = f"""
WITH r AS ({ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL}),
lists AS (
  SELECT i.order_id,
         list({{'id': i.order_item_id, 'line_number': i.line_number, 'sku': trim(i.sku, ' '),
               'quantity': i.quantity, 'unit_price': CAST(i.unit_price AS VARCHAR),
               'line_total': CAST({_LINE} AS VARCHAR)}} ORDER BY {_ITEM_ORDER}) AS items,
         CAST(sum({_LINE}) AS VARCHAR) AS total
  FROM r i GROUP BY i.order_id
)
SELECT o.order_id,
       {{'id': o.customer_id,
        'name': concat_ws(' ', trim(o.customer_first_name, ' '), trim(o.customer_last_name, ' ')),
        'email': lower(trim(o.customer_email, ' '))}} AS customer,
       {_UTC.format(col='o.ordered_at')} AS ordered_at,
       {_UTC.format(col='o.updated_at')} AS updated_at,
       upper(trim(o.order_status, ' ')) AS status,
       coalesce(l.items, []) AS items,
       coalesce(l.total, '0') AS order_total
FROM shop_orders o LEFT JOIN lists l ON l.order_id = o.order_id
WHERE o.is_deleted = FALSE
"""

GATE_AFTER_CHANGES_SQL = f"""
WITH shop_orders AS ({APPLY_ORDER_CHANGES_SQL}),
order_items AS ({APPLY_ITEM_CHANGES_SQL})
SELECT * FROM ({QUALITY_GATE_SQL})
"""

ORACLE_SQL = {
    "null_item_values": NULL_ITEM_VALUES_SQL,
    "duplicate_business_keys": DUPLICATE_BUSINESS_KEYS_SQL,
    "invalid_item_values": INVALID_ITEM_VALUES_SQL,
    "orphan_items": ORPHAN_ITEMS_SQL,
    "orders_without_active_items": ORDERS_WITHOUT_ACTIVE_ITEMS_SQL,
    "deleted_order_keys": DELETED_ORDER_KEYS_SQL,
    "deleted_item_keys": DELETED_ITEM_KEYS_SQL,
    "active_items_of_active_orders": ACTIVE_ITEMS_OF_ACTIVE_ORDERS_SQL,
    "source_counts": SOURCE_COUNTS_SQL,
    "item_line_totals": ITEM_LINE_TOTALS_SQL,
    "money_overflow": MONEY_OVERFLOW_SQL,
    "assert_metrics": ASSERT_METRICS_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "normalized_orders": NORMALIZED_ORDERS_SQL,
    "target_counts": TARGET_COUNTS_SQL,
    "target_item_ids": TARGET_ITEM_IDS_SQL,
    "missing_target_keys": MISSING_TARGET_KEYS_SQL,
    "stale_target_keys": STALE_TARGET_KEYS_SQL,
    "deleted_orders_in_target": DELETED_ORDERS_IN_TARGET_SQL,
    "deleted_items_in_target": DELETED_ITEMS_IN_TARGET_SQL,
    "key_alignment": KEY_ALIGNMENT_SQL,
    "duplicate_key_counts": DUPLICATE_KEY_COUNTS_SQL,
    "extract_integrity": EXTRACT_INTEGRITY_SQL,
    "change_feed_dedup": CHANGE_FEED_DEDUP_SQL,
    "latest_change_per_key": LATEST_CHANGE_PER_KEY_SQL,
    "apply_order_changes": APPLY_ORDER_CHANGES_SQL,
    "apply_item_changes": APPLY_ITEM_CHANGES_SQL,
    "upsert_order_rows": UPSERT_ORDER_ROWS_SQL,
    "set_orders_deleted": SET_ORDERS_DELETED_SQL,
    "update_orders_by_key": UPDATE_ORDERS_BY_KEY_SQL,
    "incremental_changed_orders": INCREMENTAL_CHANGED_ORDERS_SQL,
    "schema_contract_check": SCHEMA_CONTRACT_CHECK_SQL,
    "inspect_documents": INSPECT_DOCUMENTS_SQL,
    "append_item_batch": APPEND_ITEM_BATCH_SQL,
    "nested_items": NESTED_ITEMS_SQL,
    "expected_documents": EXPECTED_DOCUMENTS_SQL,
    "gate_after_changes": GATE_AFTER_CHANGES_SQL,
}
