"""The four intermediate results as Spark SQL over the stored clean tables.

Lasting catalog views can only be defined by a query text. They give the same
columns and rows as the functions of the same names in :mod:`bazaar.plans.marts`.
"""

CUSTOMER_LOCATIONS = """
SELECT c.customer_id, c.customer_unique_id, c.city, c.state, g.latitude, g.longitude
FROM {silver}.clean_customers c LEFT JOIN {silver}.clean_geolocation g ON c.zip_code = g.zip_code
"""

ITEMS_WITH_PRODUCTS = """
SELECT i.order_id, i.item_sequence, i.product_id, i.seller_id, i.price, i.freight_value, p.category_name, p.weight_g
FROM {silver}.clean_order_items i LEFT JOIN {silver}.clean_products p ON i.product_id = p.product_id
"""

PAYMENTS_PER_ORDER = """
SELECT order_id, sum(amount) AS total_payment_amount, sum(payments) AS payment_installments_count,
       min(named_struct('unpaid', amount IS NULL, 'less', -round(amount * 100) / 100,
                        'unnamed', payment_method IS NULL, 'method', payment_method)).method AS main_payment_method
FROM (SELECT order_id, payment_method, sum(payment_amount) AS amount, count(payment_sequence) AS payments
      FROM {silver}.clean_payments GROUP BY order_id, payment_method)
GROUP BY order_id
"""

ORDERS_ENRICHED = f"""
SELECT o.order_id, o.status, o.purchased_at, o.delivered_at, l.city AS customer_city, l.state AS customer_state, l.latitude, l.longitude,
       CAST((unix_micros(o.delivered_at) - unix_micros(o.purchased_at)) / 86400000000 AS BIGINT) AS delivery_time_days
FROM {{silver}}.clean_orders o JOIN ({CUSTOMER_LOCATIONS}) l ON o.customer_id = l.customer_id
"""

VIEWS = {
    "customer_locations": CUSTOMER_LOCATIONS,
    "items_with_products": ITEMS_WITH_PRODUCTS,
    "payments_per_order": PAYMENTS_PER_ORDER,
    "orders_enriched": ORDERS_ENRICHED,
}
