"""The reports restated as plain SQL for DuckDB, used as cross-checks in the tests.

Each statement reads the bronze tables (views named ``bronze_<table>``)
through the warehouse expressions of :mod:`bazaar.plans.warehouse_sql`.
"""

from bazaar.plans.warehouse_sql import OUTER_SPACE_RE, cents_sql, days_sql, over_warehouse

_ORDER_MONTH = """(SELECT order_id, date_trunc('month', min(purchased_at))::DATE AS month FROM silver_orders
    WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY order_id)"""

DAILY_ORDER_SUMMARY_SQL = over_warehouse(f"""
SELECT purchased_at::DATE AS purchase_date, count(*) AS orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
       sum(total_items_count)::BIGINT AS items,
       {cents_sql('sum(total_order_value)')} AS order_value,
       {cents_sql('sum(total_payment_value)')} AS paid_value,
       avg(actual_delivery_time_days) AS avg_delivery_days
FROM order_facts WHERE purchased_at IS NOT NULL GROUP BY 1
""")

MONTHLY_REVENUE_BY_STATE_SQL = over_warehouse(f"""
SELECT date_trunc('month', e.purchased_at)::DATE AS month, upper(e.customer_state) AS state, count(*) AS orders,
       {cents_sql('sum(coalesce(i.v, 0.0))')} AS revenue
FROM orders_enriched e
LEFT JOIN (SELECT order_id, sum(total_item_value) AS v FROM silver_items GROUP BY order_id) i ON e.order_id = i.order_id
WHERE e.purchased_at IS NOT NULL GROUP BY 1, 2
""")

DELIVERY_PERFORMANCE_BY_STATE_SQL = over_warehouse(f"""
SELECT upper(l.state) AS state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.delivered_at <= o.estimated_delivery_at) AS on_time_orders,
       count(*) FILTER (WHERE o.delivered_at <= o.estimated_delivery_at) / count(*) AS on_time_rate,
       avg({days_sql('o.purchased_at', 'o.delivered_at')}) AS avg_delivery_days,
       avg({days_sql('o.estimated_delivery_at', 'o.delivered_at')})
           FILTER (WHERE NOT (o.delivered_at <= o.estimated_delivery_at)) AS avg_days_late
FROM silver_orders o JOIN customer_locations l ON o.customer_id = l.customer_id
WHERE o.status = 'delivered' AND o.purchased_at IS NOT NULL AND o.delivered_at IS NOT NULL
  AND o.estimated_delivery_at IS NOT NULL
GROUP BY 1
""")

LATE_DELIVERIES_SQL = over_warehouse(f"""
SELECT order_id, customer_unique_id, status, delivered_at, estimated_delivery_at,
       {days_sql('estimated_delivery_at', 'delivered_at')} AS days_late
FROM order_facts WHERE delivered_at > estimated_delivery_at
""")

CATEGORY_MONTHLY_SALES_SQL = over_warehouse(f"""
SELECT m.month, i.category_name, count(*) AS items, {cents_sql('sum(i.price)')} AS revenue,
       {cents_sql('sum(i.freight_value)')} AS freight
FROM items_with_products i JOIN {_ORDER_MONTH} m ON i.order_id = m.order_id
GROUP BY 1, 2
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = over_warehouse(f"""
SELECT category_name, rnk::INT AS rank, product_id, revenue, items FROM (
    SELECT c.category_name, s.product_id, s.revenue, s.items,
           row_number() OVER (PARTITION BY c.category_name ORDER BY s.revenue DESC NULLS LAST, s.product_id) AS rnk
    FROM (SELECT product_id, {cents_sql('sum(price)')} AS revenue, count(*) AS items FROM silver_items GROUP BY 1) s
    JOIN (SELECT product_id, min(category_name) AS category_name FROM silver_products
          WHERE product_id IS NOT NULL AND category_name IS NOT NULL GROUP BY 1) c ON s.product_id = c.product_id
) WHERE rnk <= 10
""")

PAYMENT_METHOD_MIX_SQL = over_warehouse(f"""
SELECT month, payment_method, payments, orders, {cents_sql('a')} AS amount,
       CASE WHEN sum(a) OVER (PARTITION BY month) <> 0 THEN a / sum(a) OVER (PARTITION BY month) END AS amount_share
FROM (SELECT m.month, p.payment_method, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
             sum(p.payment_amount) AS a
      FROM silver_payments p JOIN {_ORDER_MONTH} m ON p.order_id = m.order_id GROUP BY 1, 2)
""")

INSTALLMENT_PROFILE_SQL = over_warehouse(f"""
SELECT installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
       {cents_sql('sum(payment_amount)')} AS total_amount, avg(payment_amount) AS avg_amount
FROM silver_payments WHERE payment_method = 'credit_card' GROUP BY 1
""")

REVIEW_SCORE_BY_DELAY_SQL = over_warehouse(f"""
SELECT greatest(-20, least(20, {days_sql('f.estimated_delivery_at', 'f.delivered_at')}))::BIGINT AS delay_days,
       count(*) AS reviews, avg(r.score) AS avg_score, avg(CASE WHEN r.score <= 2 THEN 1.0 ELSE 0.0 END) AS low_score_share
FROM order_facts f JOIN silver_reviews r ON f.order_id = r.order_id
WHERE f.delivered_at IS NOT NULL AND f.estimated_delivery_at IS NOT NULL AND r.score IS NOT NULL
GROUP BY 1
""")

ORDERS_BY_WEEKDAY_HOUR_SQL = over_warehouse(f"""
SELECT isodow(purchased_at)::INT AS weekday, hour(purchased_at)::INT AS hour, count(*) AS orders,
       {cents_sql('sum(total_order_value)')} AS order_value
FROM order_facts WHERE purchased_at IS NOT NULL GROUP BY 1, 2
""")

CANCELLATION_RATES_SQL = over_warehouse(f"""
SELECT month, orders, canceled, unavailable, (canceled + unavailable) / orders AS cancel_rate FROM (
    SELECT date_trunc('month', purchased_at)::DATE AS month, count(*) AS orders,
           count(*) FILTER (WHERE lower(regexp_replace(status, '{OUTER_SPACE_RE}', '', 'g')) = 'canceled') AS canceled,
           count(*) FILTER (WHERE lower(regexp_replace(status, '{OUTER_SPACE_RE}', '', 'g')) = 'unavailable') AS unavailable
    FROM silver_orders WHERE purchased_at IS NOT NULL GROUP BY 1)
""")

PRICE_OUTLIERS_SQL = over_warehouse("""
WITH priced AS (SELECT * FROM silver_items WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
med AS (SELECT product_id, quantile_cont(price, 0.5) AS product_median FROM priced GROUP BY 1 HAVING count(*) >= 5)
SELECT p.order_id, p.item_sequence, p.product_id, p.price, m.product_median,
       CASE WHEN m.product_median <> 0 THEN p.price / m.product_median END AS price_ratio
FROM priced p JOIN med m ON p.product_id = m.product_id
WHERE p.price > 3 * m.product_median OR p.price < m.product_median / 3
""")

DAILY_ORDER_ANOMALIES_SQL = over_warehouse("""
WITH d AS (SELECT purchased_at::DATE AS purchase_date, count(*) AS orders FROM order_facts
           WHERE purchased_at IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS purchase_date FROM d),
f AS (SELECT c.purchase_date, coalesce(d.orders, 0)::BIGINT AS orders FROM cal c LEFT JOIN d USING (purchase_date)),
s AS (SELECT purchase_date, orders, row_number() OVER w AS i,
             avg(orders::DOUBLE) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_mean,
             stddev_pop(orders::DOUBLE) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_std
      FROM f WINDOW w AS (ORDER BY purchase_date))
SELECT purchase_date, orders, trailing_mean, trailing_std, (orders - trailing_mean) / trailing_std AS z_score
FROM s WHERE i > 28 AND trailing_std > 0 AND abs((orders - trailing_mean) / trailing_std) >= 3
""")

REVIEW_RESPONSE_TIMES_SQL = over_warehouse("""
SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS reviews, count(answered_at) AS answered,
       count(*) FILTER (WHERE answered_at < created_at) AS negative_gaps,
       avg((epoch_us(answered_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE answered_at >= created_at)
           AS avg_hours_to_answer,
       max((epoch_us(answered_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE answered_at >= created_at)
           AS max_hours_to_answer
FROM silver_reviews WHERE created_at IS NOT NULL GROUP BY 1
""")

REVIEW_KEYWORDS_SQL = over_warehouse("""
SELECT score, rnk::INT AS rank, token, occurrences FROM (
    SELECT score, token, count(*) AS occurrences,
           row_number() OVER (PARTITION BY score ORDER BY count(*) DESC, token) AS rnk
    FROM (SELECT score, unnest(regexp_extract_all(lower(comment_message), '\\p{L}+')) AS token
          FROM silver_reviews WHERE score IS NOT NULL AND comment_message IS NOT NULL)
    GROUP BY score, token
) WHERE rnk <= 20
""")

CATEGORY_PAIRS_SQL = over_warehouse("""
WITH s AS (SELECT DISTINCT order_id, category_name FROM items_with_products
           WHERE order_id IS NOT NULL AND category_name IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM s)
SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS orders,
       count(*) / any_value(n.n) AS support
FROM s a JOIN s b ON a.order_id = b.order_id AND a.category_name < b.category_name, n
GROUP BY 1, 2
""")

FREIGHT_RATIO_BY_CATEGORY_SQL = over_warehouse(f"""
SELECT category_name, count(*) AS items, {cents_sql('sum(price)')} AS price_total,
       {cents_sql('sum(freight_value)')} AS freight_total,
       CASE WHEN sum(price) <> 0 THEN sum(freight_value) / sum(price) END AS freight_ratio
FROM items_with_products
WHERE price IS NOT NULL AND NOT isnan(price) AND freight_value IS NOT NULL AND NOT isnan(freight_value)
GROUP BY 1
""")

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code, count(*) AS points,
       count(DISTINCT (geolocation_lat, geolocation_lng)) AS distinct_points,
       avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude
FROM bronze_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND NOT isnan(geolocation_lat)
  AND geolocation_lng IS NOT NULL AND NOT isnan(geolocation_lng)
GROUP BY 1
"""

SHARED_REVIEW_IDS_SQL = over_warehouse("""
SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS review_rows
FROM silver_reviews WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT order_id) > 1
""")

PERSONS_WITH_MULTIPLE_ADDRESSES_SQL = over_warehouse("""
SELECT customer_unique_id, count(*) AS records, count(DISTINCT zip_code) AS zips, count(DISTINCT upper(state)) AS states
FROM silver_customers WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT zip_code) > 1
""")

PAYMENT_RECONCILIATION_SQL = over_warehouse(f"""
SELECT order_id, status, total_order_value, total_payment_value,
       {cents_sql('total_payment_value - total_order_value')} AS difference,
       payment_installments_count IS NOT NULL AS has_payments
FROM order_facts
WHERE total_order_value IS NOT NULL AND NOT isnan(total_order_value) AND total_payment_value IS NOT NULL
  AND NOT isnan(total_payment_value) AND abs(round((total_payment_value - total_order_value) * 100)) > 1
""")

SELLER_SCORECARD_SQL = over_warehouse(f"""
WITH so AS (SELECT DISTINCT seller_id, order_id FROM silver_items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL),
sc AS (SELECT so.seller_id, avg(r.score) AS avg_review_score FROM so
       JOIN silver_reviews r ON r.order_id = so.order_id WHERE r.score IS NOT NULL GROUP BY 1),
lt AS (SELECT so.seller_id, count(*) AS late_orders FROM so
       JOIN (SELECT DISTINCT order_id FROM silver_orders WHERE delivered_at > estimated_delivery_at) l
         ON l.order_id = so.order_id GROUP BY 1)
SELECT b.seller_id, b.items, b.orders, b.revenue, b.freight, sc.avg_review_score,
       coalesce(lt.late_orders, 0)::BIGINT AS late_orders
FROM (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, {cents_sql('sum(price)')} AS revenue,
             {cents_sql('sum(freight_value)')} AS freight FROM silver_items WHERE seller_id IS NOT NULL GROUP BY 1) b
LEFT JOIN sc ON sc.seller_id = b.seller_id LEFT JOIN lt ON lt.seller_id = b.seller_id
""")

SELLER_MONTHLY_GROWTH_SQL = over_warehouse(f"""
WITH m AS (SELECT i.seller_id, om.month, {cents_sql('sum(i.price)')} AS revenue
           FROM silver_items i JOIN {_ORDER_MONTH} om ON i.order_id = om.order_id
           WHERE i.seller_id IS NOT NULL GROUP BY 1, 2)
SELECT a.seller_id, a.month, a.revenue,
       CASE WHEN b.seller_id IS NULL THEN 0.0 ELSE b.revenue END AS prev_revenue,
       CASE WHEN b.seller_id IS NOT NULL AND b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b ON a.seller_id = b.seller_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
""")

SELLER_REVENUE_CONCENTRATION_SQL = over_warehouse(f"""
WITH r AS (SELECT seller_id, {cents_sql('sum(price)')} AS revenue FROM silver_items WHERE seller_id IS NOT NULL GROUP BY 1)
SELECT seller_id, revenue, row_number() OVER w AS rank,
       CASE WHEN sum(revenue) OVER () <> 0 THEN sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) / sum(revenue) OVER () END
           AS cumulative_share
FROM r WINDOW w AS (ORDER BY revenue DESC NULLS LAST, seller_id)
""")

_PAIRS = """(SELECT i.order_id, i.item_sequence, i.seller_id, o.customer_id, i.price, i.freight_value,
        s.state AS seller_state, s.latitude AS slat, s.longitude AS slng,
        l.state AS customer_state, l.latitude AS clat, l.longitude AS clng
 FROM silver_items i JOIN seller_dimension s ON i.seller_id = s.seller_id
 JOIN silver_orders o ON i.order_id = o.order_id JOIN customer_locations l ON o.customer_id = l.customer_id)"""

_DIST = """(SELECT order_id, item_sequence, seller_id, customer_id, price, freight_value,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(clat - slat) / 2), 2)
            + cos(radians(slat)) * cos(radians(clat)) * pow(sin(radians(clng - slng) / 2), 2)))) AS distance_km
 FROM """ + _PAIRS + """ WHERE slat IS NOT NULL AND NOT isnan(slat) AND slng IS NOT NULL AND NOT isnan(slng)
   AND clat IS NOT NULL AND NOT isnan(clat) AND clng IS NOT NULL AND NOT isnan(clng))"""

SELLER_CUSTOMER_DISTANCE_SQL = over_warehouse("SELECT * FROM " + _DIST)

NEAREST_SELLERS_BY_ZIP_SQL = over_warehouse("""
WITH z AS (SELECT zip_code, radians(latitude) AS lat, radians(longitude) AS lng FROM silver_geolocation
           WHERE zip_code IN (SELECT zip_code FROM silver_customers)
             AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
s AS (SELECT seller_id, radians(latitude) AS lat, radians(longitude) AS lng FROM seller_dimension
      WHERE seller_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT zip_code, seller_id, min(2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin((s.lat - z.lat) / 2), 2) + cos(z.lat) * cos(s.lat) * pow(sin((s.lng - z.lng) / 2), 2))))) AS distance_km
      FROM z, s GROUP BY 1, 2)
SELECT zip_code, (row_number() OVER (PARTITION BY zip_code ORDER BY distance_km, seller_id))::INT AS place, seller_id, distance_km
FROM d QUALIFY place <= 3
""")

FREIGHT_BY_DISTANCE_BAND_SQL = over_warehouse(f"""
SELECT least(3000, floor(distance_km / 100) * 100)::INT AS band_km, count(*) AS items,
       avg(CASE WHEN NOT isnan(freight_value) THEN freight_value END) AS avg_freight,
       avg(CASE WHEN NOT isnan(price) THEN price END) AS avg_price
FROM {_DIST} GROUP BY 1
""")

SELLER_STATE_FLOWS_SQL = over_warehouse(f"""
SELECT seller_state, upper(customer_state) AS customer_state, count(*) AS items, count(DISTINCT order_id) AS orders,
       avg(CASE WHEN NOT isnan(freight_value) THEN freight_value END) AS avg_freight
FROM {_PAIRS} GROUP BY 1, 2
""")

_RFM = f"""(SELECT customer_unique_id, max(purchased_at) AS last_purchase_at,
        {days_sql('max(purchased_at)', '(SELECT max(purchased_at) FROM order_facts WHERE customer_unique_id IS NOT NULL)')}
            AS recency_days,
        count(DISTINCT order_id) AS frequency, {cents_sql('sum(total_payment_value)')} AS monetary
 FROM order_facts WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY 1)"""

CUSTOMER_RFM_SQL = over_warehouse(
    "SELECT customer_unique_id, last_purchase_at, recency_days, frequency, monetary FROM " + _RFM
)

RFM_SEGMENTS_SQL = over_warehouse(f"""
WITH r AS {_RFM}, n AS (SELECT count(*) AS n FROM r),
s AS (SELECT r.*,
        (1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS LAST, customer_unique_id) - 1) / n.n))::INT AS r_score,
        (1 + floor(5 * (row_number() OVER (ORDER BY frequency NULLS LAST, customer_unique_id) - 1) / n.n))::INT AS f_score,
        (1 + floor(5 * (row_number() OVER (ORDER BY monetary NULLS LAST, customer_unique_id) - 1) / n.n))::INT AS m_score
      FROM r, n)
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_cell
FROM s
""")

_PERSON_MONTHS = """(SELECT DISTINCT customer_unique_id, date_trunc('month', purchased_at)::DATE AS month FROM order_facts
    WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL)"""

COHORT_RETENTION_SQL = over_warehouse(f"""
WITH pm AS {_PERSON_MONTHS},
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM pm GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       ((year(pm.month) - year(c.cohort_month)) * 12 + month(pm.month) - month(c.cohort_month))::INT AS months_since,
       count(*) AS active_persons, any_value(sz.cohort_size) AS cohort_size,
       count(*) / any_value(sz.cohort_size) AS retention
FROM pm JOIN c USING (customer_unique_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2
""")

REPEAT_PURCHASE_RATE_SQL = over_warehouse("""
WITH p AS (SELECT customer_unique_id, date_trunc('month', min(purchased_at))::DATE AS cohort_month,
                  count(DISTINCT order_id) AS n
           FROM order_facts WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY 1)
SELECT cohort_month, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM p GROUP BY 1
""")

CUSTOMER_ORDER_HISTORY_SQL = over_warehouse(f"""
SELECT customer_unique_id, row_number() OVER w AS order_number, order_id, purchased_at,
       {days_sql('lag(purchased_at) OVER w', 'purchased_at')} AS days_since_previous,
       {cents_sql('sum(total_payment_value) OVER (w ROWS UNBOUNDED PRECEDING)')} AS cumulative_paid
FROM order_facts WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id NULLS LAST, total_payment_value NULLS LAST)
""")

_BRONZE = [
    "bronze_customers",
    "bronze_geolocation",
    "bronze_orders",
    "bronze_order_items",
    "bronze_order_payments",
    "bronze_order_reviews",
    "bronze_products",
    "bronze_sellers",
]

# First column of each bronze table, the key the duplicate report looks at.
_FIRST_COLUMN = {
    "bronze_customers": "customer_id",
    "bronze_geolocation": "geolocation_zip_code_prefix",
    "bronze_orders": "order_id",
    "bronze_order_items": "order_id",
    "bronze_order_payments": "order_id",
    "bronze_order_reviews": "review_id",
    "bronze_products": "product_id",
    "bronze_sellers": "seller_id",
}

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT {_FIRST_COLUMN[t]} FROM {t} WHERE {_FIRST_COLUMN[t]} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM {t} WHERE {_FIRST_COLUMN[t]} IS NULL) AS null_keys"""
    for t in _BRONZE
)

SELLER_SHIPPING_SLA_SQL = over_warehouse("""
SELECT i.seller_id, date_trunc('month', i.shipping_limit_at)::DATE AS month, count(*) AS lines,
       count(*) FILTER (WHERE h.handed_at > i.shipping_limit_at) AS late_lines,
       count(*) FILTER (WHERE h.handed_at > i.shipping_limit_at) / count(*) AS late_share
FROM silver_items i
JOIN (SELECT order_id, min(transferred_to_carrier_at) AS handed_at FROM silver_orders
      WHERE order_id IS NOT NULL AND transferred_to_carrier_at IS NOT NULL GROUP BY 1) h ON i.order_id = h.order_id
WHERE i.seller_id IS NOT NULL AND i.shipping_limit_at IS NOT NULL
GROUP BY 1, 2
""")

CATEGORY_REVIEW_SCORES_SQL = over_warehouse(f"""
SELECT m.month, c.category_name, count(DISTINCT c.order_id) AS orders, count(*) AS reviews,
       avg(r.score) AS avg_score, avg(CASE WHEN r.score <= 2 THEN 1.0 ELSE 0.0 END) AS low_score_share
FROM (SELECT DISTINCT order_id, category_name FROM items_with_products WHERE order_id IS NOT NULL) c
JOIN {_ORDER_MONTH} m ON c.order_id = m.order_id
JOIN silver_reviews r ON r.order_id = c.order_id
WHERE r.score IS NOT NULL
GROUP BY 1, 2
""")

CUSTOMER_LIFETIME_VALUE_SQL = over_warehouse(f"""
SELECT customer_unique_id, first_purchase_at, last_purchase_at, orders, {cents_sql('paid')} AS paid_total,
       months_active, {cents_sql('paid / months_active * 12')} AS projected_value
FROM (SELECT customer_unique_id, min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at,
             count(DISTINCT order_id) AS orders, sum(total_payment_value) AS paid,
             ((year(max(purchased_at)) - year(min(purchased_at))) * 12 + month(max(purchased_at))
               - month(min(purchased_at)) + 1)::INT AS months_active
      FROM order_facts WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY 1)
""")

SELLER_REVIEW_RESPONSE_SQL = over_warehouse("""
WITH s AS (SELECT DISTINCT seller_id, order_id FROM silver_items WHERE seller_id IS NOT NULL),
a AS (SELECT s.seller_id, CASE WHEN r.answered_at >= r.created_at THEN epoch_us(r.answered_at) - epoch_us(r.created_at) END / 3.6e9 AS h
      FROM s JOIN silver_reviews r ON s.order_id = r.order_id WHERE r.created_at IS NOT NULL)
SELECT k.seller_id, count(a.seller_id) AS reviews, count(*) FILTER (WHERE h <= 48) AS answered_within_two_days,
       CASE WHEN count(a.seller_id) > 0 THEN count(*) FILTER (WHERE h <= 48) / count(a.seller_id) END AS share_within_two_days,
       median(h) AS median_answer_hours
FROM (SELECT DISTINCT seller_id FROM s) k LEFT JOIN a ON k.seller_id = a.seller_id GROUP BY 1
""")

OPEN_ORDERS_DAILY_SQL = over_warehouse("""
WITH o AS (SELECT min(purchased_at) AS p, min(delivered_at) AS d, min(estimated_delivery_at) AS e
    FROM silver_orders WHERE order_id IS NOT NULL GROUP BY order_id
    HAVING min(purchased_at) IS NOT NULL
       AND NOT coalesce(bool_or(lower(trim(status)) IN ('canceled', 'unavailable')), false)
       AND NOT (coalesce(bool_or(lower(trim(status)) = 'delivered'), false) AND min(delivered_at) IS NULL)),
days AS (SELECT unnest(generate_series(min(p)::DATE, max(p)::DATE, INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(p) AS open_orders, count(*) FILTER (WHERE e < day + INTERVAL 1 DAY) AS overdue_orders,
       avg(epoch_us(day + INTERVAL 1 DAY) - epoch_us(p)) / 86400e6 AS avg_age_days
FROM days LEFT JOIN o ON p < day + INTERVAL 1 DAY AND (d IS NULL OR d >= day + INTERVAL 1 DAY) GROUP BY 1
""")

SELLER_HISTORY_AT_PURCHASE_SQL = over_warehouse("""
WITH o AS (SELECT order_id, min(purchased_at) AS p, min(delivered_at) AS d, min(estimated_delivery_at) AS e
    FROM silver_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING min(purchased_at) IS NOT NULL),
s AS (SELECT DISTINCT seller_id, order_id, p, d, e FROM silver_items JOIN o USING (order_id) WHERE seller_id IS NOT NULL),
r AS (SELECT a.seller_id, a.order_id, count(*) AS n, avg(v.score) AS score
    FROM s a JOIN s b ON a.seller_id = b.seller_id AND b.p < a.p JOIN silver_reviews v ON v.order_id = b.order_id
    WHERE v.created_at < a.p AND v.score IS NOT NULL GROUP BY 1, 2)
SELECT a.seller_id, a.order_id, a.p AS purchased_at, count(b.order_id) AS prior_orders,
       count(*) FILTER (WHERE b.d < a.p) AS prior_delivered,
       count(*) FILTER (WHERE b.d < a.p AND b.d > b.e) AS prior_late,
       coalesce(any_value(r.n), 0) AS prior_reviews, any_value(r.score) AS prior_avg_score
FROM s a LEFT JOIN s b ON a.seller_id = b.seller_id AND b.p < a.p
LEFT JOIN r ON r.seller_id = a.seller_id AND r.order_id = a.order_id GROUP BY 1, 2, 3
""")

DAILY_REVENUE_SQL = f"""
WITH bought AS (SELECT order_id, min(order_purchase_timestamp)::DATE AS purchase_date FROM bronze_orders
                WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id)
SELECT purchase_date, count(DISTINCT order_id) AS orders, count(*) AS items,
       {cents_sql('coalesce(sum(price) FILTER (WHERE NOT isnan(price)), 0.0)')} AS revenue,
       {cents_sql('coalesce(sum(freight_value) FILTER (WHERE NOT isnan(freight_value)), 0.0)')} AS freight
FROM bronze_order_items JOIN bought USING (order_id) GROUP BY purchase_date
"""

SALES_CUBE_SQL = over_warehouse(f"""
WITH placed AS (SELECT order_id, date_trunc('month', min(purchased_at))::DATE AS month, min(customer_id) AS customer_id
    FROM silver_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(purchased_at) IS NOT NULL),
sold AS (SELECT p.month, upper(c.state) AS state, i.category_name, i.order_id, c.customer_unique_id, i.price
    FROM items_with_products i JOIN placed p ON i.order_id = p.order_id LEFT JOIN silver_customers c ON p.customer_id = c.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                 CASE WHEN grouping(category_name) = 0 THEN 'category_name' END) AS level,
       month, state, category_name, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS buyers,
       {cents_sql('coalesce(sum(price) FILTER (WHERE NOT isnan(price)), 0.0)')} AS revenue
FROM sold GROUP BY CUBE (month, state, category_name) HAVING count(*) > 0
""")

MATCH_SELLER_CITIES_SQL = r"""
WITH spelled AS (SELECT upper(seller_state) AS state, seller_id,
        trim(regexp_replace(strip_accents(lower(seller_city)), '\s+', ' ', 'g')) AS seller_city FROM bronze_sellers),
wanted AS (SELECT state, seller_city, count(DISTINCT seller_id) AS sellers FROM spelled
    WHERE state IS NOT NULL AND seller_city <> '' GROUP BY ALL),
known AS (SELECT upper(geolocation_state) AS state, count(*) AS n,
        trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')) AS city
    FROM bronze_geolocation GROUP BY ALL HAVING city <> ''),
compared AS (SELECT w.*, k.city, k.n, levenshtein(w.seller_city, k.city)::INT AS distance
    FROM wanted w LEFT JOIN known k ON w.state = k.state)
SELECT state, seller_city, sellers, city, distance FROM compared
QUALIFY row_number() OVER (PARTITION BY state, seller_city ORDER BY distance, n DESC, city) = 1
"""
