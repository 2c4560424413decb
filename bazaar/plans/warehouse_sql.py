"""The warehouse models written once more as plain SQL, for DuckDB.

These statements restate, independently of the Spark plans, what each model
returns. They read the bronze tables as views named ``bronze_<table>`` and
serve as cross-checks in the test suite. Shared steps are common table
expressions that each statement includes.
"""

# Characters that end a word in title case (white space or punctuation), as
# an RE2 character class.
TITLE_BREAK_CLASS = r"""[\s\[\]{}()/|\\<>!?@"^#$&~_,.:;*%+\-]"""
TITLE_WORD = r"""[^\s\[\]{}()/|\\<>!?@"^#$&~_,.:;*%+\-]*"""


def title_case_sql(expr: str) -> str:
    """Title case in DuckDB: split into word-plus-break pieces and re-case each."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '{TITLE_WORD}{TITLE_BREAK_CLASS}?'), "
        f"lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


# Unicode white space at either end of a text.
OUTER_SPACE_RE = r"^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$"


def days_sql(start: str, end: str) -> str:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def cents_sql(expr: str) -> str:
    return f"(round(({expr}) * 100.0) / 100.0)"


SILVER_CTES = f"""
silver_customers AS (
    SELECT customer_id, customer_unique_id, zip_code, city, state FROM (
        SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
               upper(customer_city) AS city, customer_state AS state,
               row_number() OVER (PARTITION BY customer_id
                   ORDER BY customer_zip_code_prefix ASC NULLS FIRST, customer_unique_id ASC NULLS LAST,
                            customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
        FROM bronze_customers) WHERE rn = 1
),
silver_geolocation AS (
    SELECT zip_code, latitude, longitude, {title_case_sql('city0')} AS city, upper(state0) AS state FROM (
        SELECT geolocation_zip_code_prefix AS zip_code, geolocation_lat AS latitude, geolocation_lng AS longitude,
               geolocation_city AS city0, geolocation_state AS state0,
               row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                   ORDER BY geolocation_lat IS NULL, coalesce(isnan(geolocation_lat), false), geolocation_lat DESC,
                            geolocation_lng ASC NULLS LAST, geolocation_city ASC NULLS LAST,
                            geolocation_state ASC NULLS LAST) AS rn
        FROM bronze_geolocation) WHERE rn = 1
),
silver_orders AS (
    SELECT order_id, customer_id, order_status AS status, order_purchase_timestamp AS purchased_at,
           order_approved_at AS approved_at, order_delivered_carrier_date AS transferred_to_carrier_at,
           order_delivered_customer_date AS delivered_at, order_estimated_delivery_date AS estimated_delivery_at
    FROM bronze_orders
),
silver_items AS (
    SELECT order_id, order_item_id AS item_sequence, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
           price, freight_value, {cents_sql('price + freight_value')} AS total_item_value
    FROM bronze_order_items
),
silver_payments AS (
    SELECT order_id, payment_sequential AS payment_sequence, lower(payment_type) AS payment_method,
           payment_installments AS installments, payment_value AS payment_amount
    FROM bronze_order_payments
),
silver_reviews AS (
    SELECT review_id, order_id, review_score AS score,
           regexp_replace(review_comment_title, '{OUTER_SPACE_RE}', '', 'g') AS comment_title,
           regexp_replace(review_comment_message, '{OUTER_SPACE_RE}', '', 'g') AS comment_message,
           review_creation_date AS created_at, review_answer_timestamp AS answered_at
    FROM bronze_order_reviews
),
silver_products AS (
    SELECT product_id, replace(product_category_name, '_', ' ') AS category_name,
           product_name_lenght AS name_length, product_description_lenght AS description_length,
           product_photos_qty AS photos_count, product_weight_g AS weight_g, product_length_cm AS length_cm,
           product_height_cm AS height_cm, product_width_cm AS width_cm
    FROM bronze_products
),
silver_sellers AS (
    SELECT seller_id, seller_zip_code_prefix AS zip_code, {title_case_sql('seller_city')} AS city,
           upper(seller_state) AS state
    FROM bronze_sellers
)"""

MART_CTES = f"""
customer_locations AS (
    SELECT c.customer_id, c.customer_unique_id, c.city, c.state, g.latitude, g.longitude
    FROM silver_customers c LEFT JOIN silver_geolocation g ON c.zip_code = g.zip_code
),
payments_per_order AS (
    SELECT order_id, sum(s) AS total_payment_amount, sum(c)::BIGINT AS payment_installments_count,
           max(CASE WHEN rn = 1 THEN payment_method END) AS main_payment_method
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY s IS NULL, {cents_sql('s')} DESC, payment_method ASC NULLS LAST) AS rn
        FROM (SELECT order_id, payment_method, sum(payment_amount) AS s, count(payment_sequence) AS c
              FROM silver_payments GROUP BY order_id, payment_method)
    ) GROUP BY order_id
),
order_facts AS (
    SELECT o.order_id, c.customer_unique_id, o.status, o.purchased_at, o.approved_at, o.delivered_at,
           o.estimated_delivery_at,
           {days_sql('o.purchased_at', 'o.delivered_at')} AS actual_delivery_time_days,
           {days_sql('o.purchased_at', 'o.estimated_delivery_at')} AS estimated_delivery_time_days,
           coalesce(i.n, 0)::BIGINT AS total_items_count,
           {cents_sql('coalesce(i.price, 0.0)')} AS total_items_price,
           {cents_sql('coalesce(i.freight, 0.0)')} AS total_freight_value,
           {cents_sql('coalesce(i.total, 0.0)')} AS total_order_value,
           {cents_sql('coalesce(p.total_payment_amount, 0.0)')} AS total_payment_value,
           p.main_payment_method, p.payment_installments_count
    FROM silver_orders o
    LEFT JOIN (SELECT customer_id, customer_unique_id FROM silver_customers) c ON o.customer_id = c.customer_id
    LEFT JOIN (SELECT order_id, count(item_sequence) AS n, sum(price) AS price, sum(freight_value) AS freight,
                      sum(total_item_value) AS total
               FROM silver_items GROUP BY order_id) i ON o.order_id = i.order_id
    LEFT JOIN payments_per_order p ON o.order_id = p.order_id
),
orders_enriched AS (
    SELECT o.order_id, o.status, o.purchased_at, o.delivered_at, l.city AS customer_city, l.state AS customer_state,
           l.latitude, l.longitude, {days_sql('o.purchased_at', 'o.delivered_at')} AS delivery_time_days
    FROM silver_orders o JOIN customer_locations l ON o.customer_id = l.customer_id
),
customer_dimension AS (
    SELECT customer_unique_id, zip_code, city, state, latitude, longitude FROM (
        SELECT c.customer_unique_id, c.zip_code, c.city, c.state, l.latitude, l.longitude,
               row_number() OVER (PARTITION BY c.customer_unique_id
                   ORDER BY lo.last_order_at DESC NULLS LAST, c.customer_id ASC NULLS LAST) AS rn
        FROM silver_customers c
        LEFT JOIN (SELECT customer_id, max(order_purchase_timestamp) AS last_order_at
                   FROM bronze_orders GROUP BY customer_id) lo ON c.customer_id = lo.customer_id
        LEFT JOIN customer_locations l ON c.customer_id = l.customer_id
    ) WHERE rn = 1
),
product_dimension AS (
    SELECT product_id, category_name, weight_g, length_cm, height_cm, width_cm,
           length_cm * height_cm * width_cm AS volume_cm3
    FROM silver_products
),
seller_dimension AS (
    SELECT s.seller_id, s.zip_code, s.city, s.state, g.latitude, g.longitude
    FROM silver_sellers s LEFT JOIN silver_geolocation g ON s.zip_code = g.zip_code
),
items_with_products AS (
    SELECT i.order_id, i.item_sequence, i.product_id, i.seller_id, i.price, i.freight_value, p.category_name, p.weight_g
    FROM silver_items i LEFT JOIN silver_products p ON i.product_id = p.product_id
)"""

WITH_WAREHOUSE = "WITH " + SILVER_CTES.strip() + ",\n" + MART_CTES.strip() + "\n"


def over_warehouse(body: str) -> str:
    """A statement that can use every silver table and mart by name.

    A body that starts with its own ``WITH`` has its expressions appended to
    the shared ones.
    """
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return WITH_WAREHOUSE.rstrip() + ",\n" + body[5:] + "\n"
    return WITH_WAREHOUSE + body + "\n"


CLEAN_CUSTOMERS_SQL = over_warehouse("SELECT * FROM silver_customers")
CLEAN_GEOLOCATION_SQL = over_warehouse("SELECT * FROM silver_geolocation")
CLEAN_ORDERS_SQL = over_warehouse("SELECT * FROM silver_orders")
CLEAN_ORDER_ITEMS_SQL = over_warehouse("SELECT * FROM silver_items")
CLEAN_PAYMENTS_SQL = over_warehouse("SELECT * FROM silver_payments")
CLEAN_REVIEWS_SQL = over_warehouse("SELECT * FROM silver_reviews")
CLEAN_PRODUCTS_SQL = over_warehouse("SELECT * FROM silver_products")
CLEAN_SELLERS_SQL = over_warehouse("SELECT * FROM silver_sellers")
CUSTOMER_LOCATIONS_SQL = over_warehouse("SELECT * FROM customer_locations")
ITEMS_WITH_PRODUCTS_SQL = over_warehouse("SELECT * FROM items_with_products")
PAYMENTS_PER_ORDER_SQL = over_warehouse("SELECT * FROM payments_per_order")
ORDERS_ENRICHED_SQL = over_warehouse("SELECT * FROM orders_enriched")
CUSTOMER_DIMENSION_SQL = over_warehouse("SELECT * FROM customer_dimension")
PRODUCT_DIMENSION_SQL = over_warehouse("SELECT * FROM product_dimension")
SELLER_DIMENSION_SQL = over_warehouse("SELECT * FROM seller_dimension")
ORDER_FACTS_SQL = over_warehouse("SELECT * FROM order_facts")
