"""The quality checks restated as plain SQL for DuckDB, used as cross-checks in the tests."""

from bazaar.plans.warehouse_sql import over_warehouse

# Order statuses the fact accepts, compared exactly.
_ACCEPTED = "'delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'approved', 'unavailable', 'created'"

CHECK_UNIQUE_SQL = over_warehouse("""
SELECT order_id AS value, count(*) AS n_records FROM order_facts
WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
""")

CHECK_NOT_NULL_SQL = over_warehouse("SELECT order_id, status FROM order_facts WHERE customer_unique_id IS NULL")

CHECK_RELATIONSHIP_SQL = over_warehouse("""
SELECT i.order_id, i.item_sequence, i.product_id FROM silver_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id)
""")

CHECK_ACCEPTED_VALUES_SQL = over_warehouse(f"""
SELECT status AS value, count(*) AS n_records FROM order_facts
WHERE status IS NOT NULL AND status NOT IN ({_ACCEPTED}) GROUP BY 1
""")

CHECK_EXPRESSION_SQL = over_warehouse("""
SELECT order_id, total_order_value FROM order_facts
WHERE total_order_value IS NOT NULL AND (total_order_value < 0 OR isnan(total_order_value))
""")

QUALITY_REPORT_SQL = over_warehouse(f"""
SELECT model, column_name, rule, failures, failures = 0 AS passed FROM (
  SELECT 'order_facts' AS model, 'order_id' AS column_name, 'unique' AS rule,
         (SELECT count(*) FROM (SELECT order_id FROM order_facts WHERE order_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'order_facts', 'order_id', 'not_null', (SELECT count(*) FROM order_facts WHERE order_id IS NULL)
  UNION ALL SELECT 'order_facts', 'customer_unique_id', 'not_null',
         (SELECT count(*) FROM order_facts WHERE customer_unique_id IS NULL)
  UNION ALL SELECT 'order_facts', 'customer_unique_id', 'relationships',
         (SELECT count(*) FROM order_facts f WHERE f.customer_unique_id IS NOT NULL AND NOT EXISTS
             (SELECT 1 FROM customer_dimension d WHERE d.customer_unique_id = f.customer_unique_id))
  UNION ALL SELECT 'order_facts', 'status', 'accepted_values',
         (SELECT count(DISTINCT status) FROM order_facts WHERE status IS NOT NULL AND status NOT IN ({_ACCEPTED}))
  UNION ALL SELECT 'order_facts', 'total_order_value', 'expression_is_true',
         (SELECT count(*) FROM order_facts WHERE total_order_value < 0 OR isnan(total_order_value))
  UNION ALL SELECT 'customer_dimension', 'customer_unique_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_unique_id FROM customer_dimension WHERE customer_unique_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'customer_dimension', 'customer_unique_id', 'not_null',
         (SELECT count(*) FROM customer_dimension WHERE customer_unique_id IS NULL)
  UNION ALL SELECT 'product_dimension', 'product_id', 'unique',
         (SELECT count(*) FROM (SELECT product_id FROM product_dimension WHERE product_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'product_dimension', 'product_id', 'not_null',
         (SELECT count(*) FROM product_dimension WHERE product_id IS NULL)
)
""")

TRUSTED_ORDER_FACTS_SQL = over_warehouse(f"""
SELECT * FROM (SELECT order_id, customer_unique_id, status, total_order_value, concat_ws(',',
    CASE WHEN order_id IN (SELECT order_id FROM order_facts WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
         THEN 'order_id_unique' END,
    CASE WHEN order_id IS NULL THEN 'order_id_not_null' END,
    CASE WHEN customer_unique_id IS NULL THEN 'customer_not_null' END,
    CASE WHEN customer_unique_id IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM customer_dimension d WHERE d.customer_unique_id = f.customer_unique_id) THEN 'customer_known' END,
    CASE WHEN status NOT IN ({_ACCEPTED}) THEN 'status_accepted' END,
    CASE WHEN total_order_value < 0 OR isnan(total_order_value) THEN 'order_value_not_negative' END) AS failed_rules
FROM order_facts f) WHERE failed_rules <> ''
""")
