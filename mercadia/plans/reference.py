"""Reference SQL of the reports, for checking them against another engine.

Each constant states in DuckDB SQL what the query of the same name returns,
over the raw tables registered as views under their own names.  The SQL is
written independently of the Spark plans (window functions where Spark uses
aggregations, integer arithmetic for rounding) so that a shared misreading
is unlikely; tests run both and compare the results.

"First row in table order" is the scan order of a view, numbered with
``row_number() OVER ()``.  Surrogate-key values are open, so no constant
returns them.
"""

# White space stripped from the ends of city names: the characters of
# Python's str.isspace(), as code points.
_WS = " || ".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
)


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END AS {col}"
    )


def _days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS INTEGER)"


def _pct(part: str, whole: str) -> str:
    """r2(part / whole * 100) for non-negative integer counts, as a double."""
    return f"CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100"


def _mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


def _r2_ratio(num: str, den: str) -> str:
    """r2(num / den) for a sum ``num`` with at most two decimals and a count ``den``."""
    cents = f"CAST(round(({num}) * 100) AS HUGEINT)"
    return (
        f"CAST(sign({cents}) * ((2 * abs({cents}) + ({den})) // (2 * nullif({den}, 0))) AS DOUBLE) / 100"
    )


def _r2_mean(col: str) -> str:
    """r2 of the mean of a column with at most two decimals."""
    return _r2_ratio(f"sum({col})", f"count({col})")


_CLEAN = f"""
cust_raw AS (SELECT *, row_number() OVER () AS pos FROM customers),
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         trim(lower(customer_city), {_WS}) AS customer_city, upper(customer_state) AS customer_state
  FROM cust_raw QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1
),
clean_customers_f AS (
  SELECT * FROM clean_customers WHERE customer_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
),
prod_raw AS (SELECT *, row_number() OVER () AS pos FROM products),
clean_products AS (
  SELECT product_id, coalesce(product_category_name, 'sin_categoria') AS product_category_name,
         coalesce(product_name_lenght, 0) AS product_name_lenght,
         coalesce(product_description_lenght, 0) AS product_description_lenght,
         coalesce(product_photos_qty, 0) AS product_photos_qty,
         coalesce(product_weight_g, 0) AS product_weight_g, coalesce(product_length_cm, 0) AS product_length_cm,
         coalesce(product_height_cm, 0) AS product_height_cm, coalesce(product_width_cm, 0) AS product_width_cm
  FROM prod_raw QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1
),
sell_raw AS (SELECT *, row_number() OVER () AS pos FROM sellers),
clean_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, trim(lower(seller_city), {_WS}) AS seller_city,
         upper(seller_state) AS seller_state
  FROM sell_raw QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY pos) = 1
),
ord_raw AS (SELECT *, row_number() OVER () AS pos FROM order_headers),
clean_orders AS (
  SELECT order_id, customer_id, lower(order_status) AS order_status,
         {_ts('order_purchase_timestamp')}, {_ts('order_approved_at')}, {_ts('order_delivered_carrier_date')},
         {_ts('order_delivered_customer_date')}, {_ts('order_estimated_delivery_date')}
  FROM ord_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
),
item_raw AS (SELECT *, row_number() OVER () AS pos FROM order_items),
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, {_ts('shipping_limit_date')}, price, freight_value, pos
  FROM item_raw WHERE price >= 0 AND freight_value >= 0
),
pay_raw AS (SELECT *, row_number() OVER () AS pos FROM order_payments),
clean_order_payments AS (
  SELECT order_id, payment_sequential, lower(payment_type) AS payment_type, payment_installments, payment_value, pos
  FROM pay_raw WHERE payment_value >= 0 AND payment_installments > 0
),
rev_raw AS (SELECT *, row_number() OVER () AS pos FROM order_reviews),
rev_first AS (
  SELECT * FROM rev_raw QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY pos) = 1
),
clean_order_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
         {_ts('review_creation_date')}, {_ts('review_answer_timestamp')}
  FROM rev_first WHERE review_score BETWEEN 1 AND 5
)"""

_ROLLUPS = """
order_item_rollup AS (
  SELECT order_id, CAST(count(*) AS INTEGER) AS items_count,
         CAST(sum(price) AS DECIMAL(10,2)) AS total_items_price,
         CAST(sum(freight_value) AS DECIMAL(10,2)) AS total_freight,
         first(product_id ORDER BY order_item_id, pos) AS product_id,
         first(seller_id ORDER BY order_item_id, pos) AS seller_id
  FROM clean_order_items GROUP BY order_id
),
order_payment_rollup AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(10,2)) AS total_payment,
         max(payment_installments) AS max_installments,
         first(payment_type ORDER BY payment_sequential, pos) AS payment_type
  FROM clean_order_payments GROUP BY order_id
),
order_review_rollup AS (
  SELECT order_id,
         CAST(CAST((2 * sum(review_score) * 100 + count(review_score)) // (2 * count(review_score)) AS DECIMAL(10,0))
              / 100 AS DECIMAL(3,2)) AS review_score
  FROM clean_order_reviews GROUP BY order_id
)"""

_DELIVERY = f"""
delivery_metrics AS (
  SELECT *,
    {_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_time_days,
    {_days('order_purchase_timestamp', 'order_estimated_delivery_date')} AS estimated_delivery_time_days,
    coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_delayed,
    coalesce(greatest({_days('order_estimated_delivery_date', 'order_delivered_customer_date')}, 0), 0)
      AS delay_days
  FROM clean_orders
)"""

_FACT = """
calendar AS (
  SELECT d::DATE AS full_date, CAST(datediff('day', lo, d::DATE) + 1 AS BIGINT) AS date_key
  FROM (SELECT min(order_purchase_timestamp::DATE) AS lo, max(order_purchase_timestamp::DATE) AS hi
        FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
),
translation AS (SELECT * FROM category_translation),
dim_products AS (
  SELECT p.*, CASE WHEN p.product_category_name = 'sin_categoria' THEN 'without_category'
                   ELSE coalesce(t.product_category_name_english, 'without_category') END
              AS product_category_name_english,
         CAST(CAST(p.product_length_cm AS BIGINT) * p.product_height_cm * p.product_width_cm AS DECIMAL(12,2))
              AS product_volume_cm3,
         CASE WHEN p.product_weight_g = 0 THEN 'desconocido' WHEN p.product_weight_g < 500 THEN 'pequeno'
              WHEN p.product_weight_g < 2000 THEN 'mediano' ELSE 'grande' END AS product_size
  FROM clean_products p LEFT JOIN translation t ON p.product_category_name = t.product_category_name
),
fact AS (
  SELECT o.order_id, o.customer_id, i.product_id AS first_product, i.seller_id AS first_seller,
         c.date_key AS purchase_date_key, o.order_status,
         coalesce(i.items_count, 0) AS items_count,
         coalesce(i.total_items_price, 0) AS total_items_price,
         coalesce(i.total_freight, 0) AS total_freight,
         coalesce(p.total_payment, 0) AS total_payment,
         CAST(coalesce(i.total_items_price, 0) + coalesce(i.total_freight, 0) AS DECIMAL(10,2)) AS order_total_value,
         coalesce(p.max_installments, 1) AS max_installments, p.payment_type,
         coalesce(r.review_score, 0) AS review_score,
         o.delivery_time_days, o.estimated_delivery_time_days, o.is_delayed, o.delay_days
  FROM delivery_metrics o
  JOIN clean_customers_f cu ON cu.customer_id = o.customer_id
  JOIN calendar c ON c.full_date = o.order_purchase_timestamp::DATE
  LEFT JOIN order_item_rollup i ON i.order_id = o.order_id
  LEFT JOIN order_payment_rollup p ON p.order_id = o.order_id
  LEFT JOIN order_review_rollup r ON r.order_id = o.order_id
),
valid AS (
  SELECT * FROM fact WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


CLEAN_CUSTOMERS_SQL = _with(_CLEAN) + "\nSELECT * FROM clean_customers_f"
CLEAN_PRODUCTS_SQL = _with(_CLEAN) + "\nSELECT * FROM clean_products"
CLEAN_SELLERS_SQL = _with(_CLEAN) + "\nSELECT * FROM clean_sellers"
CLEAN_ORDERS_SQL = _with(_CLEAN) + "\nSELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = _with(_CLEAN) + "\nSELECT * EXCLUDE (pos) FROM clean_order_items"
CLEAN_ORDER_PAYMENTS_SQL = _with(_CLEAN) + "\nSELECT * EXCLUDE (pos) FROM clean_order_payments"
CLEAN_ORDER_REVIEWS_SQL = _with(_CLEAN) + "\nSELECT * FROM clean_order_reviews"
ORDER_ITEM_ROLLUP_SQL = _with(_CLEAN, _ROLLUPS) + "\nSELECT * FROM order_item_rollup"
ORDER_PAYMENT_ROLLUP_SQL = _with(_CLEAN, _ROLLUPS) + "\nSELECT * FROM order_payment_rollup"
ORDER_REVIEW_ROLLUP_SQL = _with(_CLEAN, _ROLLUPS) + "\nSELECT * FROM order_review_rollup"
DELIVERY_METRICS_SQL = _with(_CLEAN, _DELIVERY) + "\nSELECT * FROM delivery_metrics"

DIM_DATE_SQL = _with(_CLEAN, _DELIVERY, _ROLLUPS, _FACT) + """
SELECT date_key, full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(isodow(full_date) - 1 AS INTEGER) AS day_of_week, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, monthname(full_date) AS month_name,
       dayname(full_date) AS day_name, 'Q' || quarter(full_date) AS quarter_name,
       isodow(full_date) IN (6, 7) AS is_weekend
FROM calendar"""

_A = _with(_CLEAN, _DELIVERY, _ROLLUPS, _FACT)

MV_SALES_BY_MONTH_SQL = _A + f"""
SELECT CAST(year(c.full_date) AS INTEGER) AS year, CAST(month(c.full_date) AS INTEGER) AS month,
       monthname(c.full_date) AS month_name, count(DISTINCT v.order_id) AS total_orders,
       count(DISTINCT v.customer_id) AS unique_customers, CAST(sum(v.items_count) AS BIGINT) AS total_items_sold,
       CAST(sum(v.total_items_price) AS DECIMAL(20,2)) AS total_items_revenue,
       CAST(sum(v.total_freight) AS DECIMAL(20,2)) AS total_freight_revenue,
       CAST(sum(v.order_total_value) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('v.order_total_value')} AS avg_order_value, {_mean('v.review_score')} AS avg_review_score,
       count(*) FILTER (WHERE v.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE v.is_delayed)', 'count(*)')} AS delayed_percentage
FROM valid v JOIN calendar c ON c.date_key = v.purchase_date_key
GROUP BY 1, 2, 3 ORDER BY 1, 2"""

_REGION = """CASE
  WHEN {s} IN ('SP','RJ','MG','ES') THEN 'Sudeste' WHEN {s} IN ('PR','SC','RS') THEN 'Sur'
  WHEN {s} IN ('BA','SE','AL','PE','PB','RN','CE','PI','MA') THEN 'Nordeste'
  WHEN {s} IN ('GO','MT','MS','DF') THEN 'Centro-Oeste'
  WHEN {s} IN ('AM','RR','AP','PA','TO','RO','AC') THEN 'Norte' ELSE 'Desconocido' END"""

MV_SALES_BY_REGION_SQL = _A + f"""
SELECT {_REGION.format(s='cu.customer_state')} AS customer_region, count(DISTINCT v.order_id) AS total_orders,
       count(DISTINCT v.customer_id) AS unique_customers,
       CAST(sum(v.order_total_value) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('v.order_total_value')} AS avg_order_value, {_mean('v.delivery_time_days')} AS avg_delivery_days,
       {_mean('v.review_score')} AS avg_review_score, count(*) FILTER (WHERE v.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE v.is_delayed)', 'count(*)')} AS delayed_percentage
FROM valid v JOIN clean_customers_f cu ON cu.customer_id = v.customer_id
GROUP BY 1 ORDER BY total_revenue DESC"""

MV_DELIVERY_ANALYSIS_SQL = _A + f"""
SELECT CAST(year(c.full_date) AS INTEGER) AS year, CAST(quarter(c.full_date) AS INTEGER) AS quarter,
       'Q' || quarter(c.full_date) AS quarter_name, count(*) AS total_orders,
       {_mean('f.delivery_time_days')} AS avg_actual_delivery_days,
       {_mean('f.estimated_delivery_time_days')} AS avg_estimated_delivery_days,
       {_mean('f.delay_days')} AS avg_delay_days, count(*) FILTER (WHERE f.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE f.is_delayed)', 'count(*)')} AS delayed_percentage,
       count(*) FILTER (WHERE f.delivery_time_days <= 7) AS delivered_within_week,
       count(*) FILTER (WHERE f.delivery_time_days > 30) AS delivered_after_month
FROM fact f JOIN calendar c ON c.date_key = f.purchase_date_key
WHERE f.order_status = 'delivered'
GROUP BY 1, 2, 3 ORDER BY 1, 2"""

MV_PAYMENT_ANALYSIS_SQL = _A + f"""
SELECT payment_type, count(DISTINCT order_id) AS total_orders,
       CAST(sum(order_total_value) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('order_total_value')} AS avg_order_value, {_mean('max_installments')} AS avg_installments,
       {_mean('review_score')} AS avg_review_score,
       {_pct('count(*)', '(SELECT count(*) FROM valid)')} AS percentage_of_orders
FROM valid GROUP BY payment_type ORDER BY total_orders DESC"""

WAREHOUSE_KPIS_SQL = _A + f"""
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(order_total_value) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('order_total_value')} AS avg_order_value, {_mean('delivery_time_days')} AS avg_delivery_days,
       {_mean('review_score')} AS avg_review_score, count(*) FILTER (WHERE is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delayed_percentage
FROM valid"""

FACT_STATISTICS_SQL = _A + f"""
SELECT {_mean('order_total_value')} AS avg_order_value, min(order_total_value) AS min_order_value,
       max(order_total_value) AS max_order_value, {_mean('items_count')} AS avg_items,
       {_mean('delivery_time_days')} AS avg_delivery_days, {_mean('review_score')} AS avg_review_score,
       count(*) FILTER (WHERE is_delayed) AS delayed_orders,
       CAST(count(*) FILTER (WHERE is_delayed) AS DOUBLE) * 100 / count(*) AS delayed_rate
FROM fact"""

STATUS_DISTRIBUTION_SQL = _A + f"""
SELECT order_status, count(*) AS count, {_pct('count(*)', '(SELECT count(*) FROM fact)')} AS percentage
FROM fact GROUP BY order_status ORDER BY count DESC"""

PAYMENT_TYPE_DISTRIBUTION_SQL = _A + f"""
SELECT payment_type, count(*) AS count, {_pct('count(*)', '(SELECT count(*) FROM fact)')} AS percentage
FROM fact WHERE payment_type IS NOT NULL GROUP BY payment_type ORDER BY count DESC, payment_type LIMIT 5"""

MV_CUSTOMER_RECURRENCE_SQL = _A + f"""
, per_customer AS (
  SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(order_total_value) AS total_spent,
         CAST(sum(order_total_value) AS DOUBLE) / count(order_total_value) AS mean_value,
         CAST(sum(review_score) AS DOUBLE) / count(review_score) AS mean_review
  FROM valid GROUP BY customer_id
)
SELECT CASE WHEN order_count = 1 THEN '1 orden' WHEN order_count = 2 THEN '2 ordenes'
            WHEN order_count <= 5 THEN '3-5 ordenes' ELSE '6+ ordenes' END AS customer_segment,
       count(*) AS customer_count, CAST(sum(total_spent) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('total_spent')} AS avg_customer_value, {_mean('mean_value')} AS avg_order_value,
       {_mean('mean_review')} AS avg_review_score
FROM per_customer GROUP BY 1 ORDER BY min(order_count)"""

TOP5_CATEGORIES_SQL = _A + """
SELECT dp.product_category_name_english AS category, count(DISTINCT v.order_id) AS orders,
       'R$ ' || format('{:,.2f}', sum(v.order_total_value)) AS revenue
FROM valid v JOIN dim_products dp ON dp.product_id = v.first_product
WHERE dp.product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY sum(v.order_total_value) DESC, category LIMIT 5"""

MV_TOP_PRODUCTS_SQL = _A + f"""
SELECT dp.product_id, dp.product_category_name_english AS category, dp.product_size AS size_category,
       count(DISTINCT v.order_id) AS total_orders, CAST(sum(v.items_count) AS BIGINT) AS total_units_sold,
       CAST(sum(v.total_items_price) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('v.review_score')} AS avg_review_score, {_mean('v.delivery_time_days')} AS avg_delivery_days
FROM valid v JOIN dim_products dp ON dp.product_id = v.first_product
GROUP BY 1, 2, 3 ORDER BY total_revenue DESC, dp.product_id LIMIT 1000"""

MV_SELLER_PERFORMANCE_SQL = _A + f"""
SELECT s.seller_id, s.seller_city, s.seller_state, {_REGION.format(s='s.seller_state')} AS seller_region,
       count(DISTINCT v.order_id) AS total_orders, CAST(sum(v.order_total_value) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('v.order_total_value')} AS avg_order_value, {_mean('v.delivery_time_days')} AS avg_delivery_days,
       {_mean('v.review_score')} AS avg_review_score, count(*) FILTER (WHERE v.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE v.is_delayed)', 'count(*)')} AS delayed_percentage
FROM valid v JOIN clean_sellers s ON s.seller_id = v.first_seller
GROUP BY 1, 2, 3, 4 ORDER BY total_revenue DESC"""

MV_PRODUCT_CATEGORIES_SQL = _A + f"""
SELECT dp.product_category_name_english AS category, count(DISTINCT dp.product_id) AS unique_products,
       count(DISTINCT v.order_id) AS total_orders, CAST(sum(v.items_count) AS BIGINT) AS total_units_sold,
       CAST(sum(v.total_items_price) AS DECIMAL(20,2)) AS total_revenue,
       {_mean('v.total_items_price')} AS avg_revenue_per_order, {_mean('v.review_score')} AS avg_review_score,
       {_mean('dp.product_weight_g')} AS avg_product_weight, {_mean('dp.product_volume_cm3')} AS avg_product_volume
FROM valid v JOIN dim_products dp ON dp.product_id = v.first_product
WHERE dp.product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC"""


_ITEMS = f"""
item_rows AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, i.pos,
         o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.delivery_time_days,
         o.estimated_delivery_time_days, o.is_delayed, o.delay_days
  FROM clean_order_items i
  JOIN delivery_metrics o ON o.order_id = i.order_id
  JOIN clean_customers_f cu ON cu.customer_id = o.customer_id
  JOIN clean_products pr ON pr.product_id = i.product_id
  JOIN clean_sellers se ON se.seller_id = i.seller_id
  WHERE o.order_purchase_timestamp::DATE BETWEEN DATE '2016-01-01' AND DATE '2020-12-31'
),
review_mean AS (
  SELECT order_id, sum(review_score) AS s, count(review_score) AS n FROM clean_order_reviews GROUP BY order_id
),
item_fact AS (
  SELECT r.*, CAST(r.price + r.freight_value AS DECIMAL(10,2)) AS total_order_value,
         CASE WHEN p.total_payment IS NULL THEN NULL
              WHEN row_number() OVER (PARTITION BY r.order_id ORDER BY r.order_item_id, r.pos) = 1
              THEN p.total_payment ELSE 0 END AS payment_value,
         CAST((2 * rv.s + rv.n) // (2 * rv.n) AS INTEGER) AS review_score,
         CASE WHEN r.delivery_time_days IS NULL THEN NULL ELSE r.delay_days END AS delivery_delay_days,
         coalesce(r.order_status = 'canceled', false) AS is_cancelled,
         r.order_purchase_timestamp::DATE AS day,
         CAST(strftime(r.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS purchase_date_key,
         CAST(strftime(r.order_delivered_customer_date, '%Y%m%d') AS INTEGER) AS delivery_date_key
  FROM item_rows r
  LEFT JOIN order_payment_rollup p ON p.order_id = r.order_id
  LEFT JOIN review_mean rv ON rv.order_id = r.order_id
),
dim_customers_b AS (
  SELECT *, {_REGION.format(s='customer_state')} AS customer_region FROM clean_customers_f
),
dim_sellers_b AS (
  SELECT *, {_REGION.format(s='seller_state')} AS seller_region FROM clean_sellers
),
season_of AS (
  SELECT m, CASE WHEN m IN (12, 1, 2) THEN 'Verano' WHEN m IN (3, 4, 5) THEN 'Otoño'
                 WHEN m IN (6, 7, 8) THEN 'Invierno' ELSE 'Primavera' END AS season
  FROM range(1, 13) t(m)
)"""

_B = _with(_CLEAN, _DELIVERY, _ROLLUPS, _FACT, _ITEMS)
_MONEY = "AS DECIMAL(20,2))"

SALES_BY_YEAR_MONTH_SQL = _B + f"""
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, monthname(day) AS month_name,
       count(DISTINCT order_id) AS num_orders, CAST(sum(total_order_value) {_MONEY} AS total_revenue,
       {_mean('total_order_value')} AS avg_order_value, CAST(sum(price) {_MONEY} AS product_revenue,
       CAST(sum(freight_value) {_MONEY} AS freight_revenue
FROM item_fact GROUP BY 1, 2, 3 ORDER BY 1, 2"""

SALES_BY_WEEKDAY_SQL = _B + f"""
SELECT dayname(day) AS day_name, CAST(dayofweek(day) AS INTEGER) AS day_of_week,
       count(DISTINCT order_id) AS num_orders, CAST(sum(total_order_value) {_MONEY} AS total_revenue,
       {_mean('total_order_value')} AS avg_order_value
FROM item_fact GROUP BY 1, 2 ORDER BY 2"""

SALES_BY_SEASON_SQL = _B + f"""
SELECT s.season, count(DISTINCT order_id) AS num_orders, CAST(sum(total_order_value) {_MONEY} AS total_revenue,
       {_mean('total_order_value')} AS avg_order_value
FROM item_fact f JOIN season_of s ON s.m = month(f.day) GROUP BY 1 ORDER BY total_revenue DESC"""

CATEGORY_ANALYSIS_SQL = _B + f"""
SELECT dp.product_category_name_english, count(DISTINCT f.order_id) AS num_orders, count(*) AS num_items_sold,
       CAST(sum(f.total_order_value) {_MONEY} AS total_revenue, {_mean('f.price')} AS avg_price,
       {_mean('f.freight_value')} AS avg_freight, {_mean('f.review_score')} AS avg_rating,
       {_mean('f.delivery_time_days')} AS avg_delivery_days
FROM item_fact f JOIN dim_products dp ON dp.product_id = f.product_id GROUP BY 1 ORDER BY total_revenue DESC"""

TOP_CATEGORIES_SQL = _B + f"""
SELECT dp.product_category_name_english, count(DISTINCT f.order_id) AS num_orders, count(*) AS num_items,
       CAST(sum(f.total_order_value) {_MONEY} AS total_revenue, {_mean('f.price')} AS avg_price,
       {_mean('f.review_score')} AS avg_rating
FROM item_fact f JOIN dim_products dp ON dp.product_id = f.product_id
GROUP BY 1 ORDER BY total_revenue DESC, 1 LIMIT 10"""

CUSTOMER_VALUE_BY_STATE_SQL = _B + f"""
SELECT c.customer_state, c.customer_region, count(DISTINCT c.customer_unique_id) AS num_unique_customers,
       count(DISTINCT f.order_id) AS num_orders, CAST(sum(f.total_order_value) {_MONEY} AS total_revenue,
       {_mean('f.total_order_value')} AS avg_order_value,
       CAST(sum(f.total_order_value) AS DOUBLE) / count(DISTINCT c.customer_unique_id) AS revenue_per_customer
FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id GROUP BY 1, 2 ORDER BY total_revenue DESC"""

V_SELLER_PERFORMANCE_SQL = _B + f"""
SELECT s.seller_id, s.seller_state, s.seller_region, count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.total_order_value) {_MONEY} AS total_revenue, {_mean('f.review_score')} AS avg_rating,
       {_mean('f.delivery_time_days')} AS avg_delivery_time, count(*) FILTER (WHERE f.is_delayed) AS delayed_orders
FROM item_fact f JOIN dim_sellers_b s ON s.seller_id = f.seller_id GROUP BY 1, 2, 3 ORDER BY total_revenue DESC"""

DELIVERY_BY_CUSTOMER_REGION_SQL = _B + f"""
SELECT c.customer_region, c.customer_state, count(DISTINCT f.order_id) AS num_orders,
       {_r2_mean('f.delivery_time_days')} AS avg_delivery_days,
       {_r2_mean('f.estimated_delivery_time_days')} AS avg_estimated_days,
       {_r2_mean('f.delivery_delay_days')} AS avg_delay_days,
       count(*) FILTER (WHERE f.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE f.is_delayed)', 'count(*)')} AS pct_delayed
FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id
WHERE f.delivery_time_days IS NOT NULL GROUP BY 1, 2 ORDER BY avg_delivery_days"""

RATING_ANALYSIS_SQL = _B + f"""
SELECT review_score AS rating, count(DISTINCT order_id) AS num_orders,
       {_r2_mean('total_order_value')} AS avg_order_value, {_r2_mean('delivery_time_days')} AS avg_delivery_days,
       count(*) FILTER (WHERE is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS pct_delayed
FROM item_fact WHERE review_score IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"""

DELAY_VS_RATING_SQL = _B + f"""
SELECT CASE WHEN is_delayed THEN 'Con Retraso' ELSE 'Sin Retraso' END AS delivery_status,
       count(DISTINCT order_id) AS num_orders, {_r2_mean('review_score')} AS avg_rating,
       {_r2_mean('delivery_delay_days')} AS avg_delay_days
FROM item_fact WHERE review_score IS NOT NULL AND delivery_time_days IS NOT NULL GROUP BY 1"""

REPEAT_CUSTOMER_SEGMENTS_SQL = _B + f"""
, per_person AS (
  SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS n, sum(f.total_order_value) AS spent
  FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id GROUP BY 1
)
SELECT CASE WHEN n = 1 THEN 'Una compra' WHEN n = 2 THEN 'Dos compras' WHEN n <= 5 THEN '3-5 compras'
            ELSE 'Más de 5 compras' END AS customer_segment,
       count(*) AS num_customers, {_r2_mean('spent')} AS avg_lifetime_value,
       CAST(sum(spent) {_MONEY} AS total_revenue,
       {_pct('count(*)', '(SELECT count(*) FROM per_person)')} AS pct_customers
FROM per_person GROUP BY 1 ORDER BY min(n)"""

COHORT_REVENUE_SQL = _B + f"""
, per_person AS (
  SELECT c.customer_unique_id, min(year(f.day)) AS cy, min(month(f.day)) AS cm, sum(f.total_order_value) AS spent
  FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id GROUP BY 1
)
SELECT CAST(cy AS INTEGER) AS cohort_year, CAST(cm AS INTEGER) AS cohort_month, count(*) AS cohort_size,
       CAST(sum(spent) {_MONEY} AS total_revenue, {_r2_ratio('sum(spent)', 'count(*)')} AS revenue_per_customer
FROM per_person GROUP BY 1, 2 ORDER BY 1, 2"""

BUSINESS_KPIS_SQL = _B + f"""
SELECT count(DISTINCT f.order_id) AS total_orders, count(DISTINCT c.customer_unique_id) AS total_unique_customers,
       count(DISTINCT f.product_id) AS total_products_sold, count(DISTINCT f.seller_id) AS total_sellers,
       CAST(sum(f.total_order_value) {_MONEY} AS total_revenue, {_r2_mean('f.total_order_value')} AS avg_order_value,
       {_r2_mean('f.price')} AS avg_product_price, {_r2_mean('f.freight_value')} AS avg_freight,
       {_r2_mean('f.review_score')} AS avg_rating, {_r2_mean('f.delivery_time_days')} AS avg_delivery_days,
       count(*) FILTER (WHERE f.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE f.is_delayed)', 'count(*)')} AS pct_delayed,
       count(*) FILTER (WHERE f.is_cancelled) AS cancelled_orders,
       {_pct('count(*) FILTER (WHERE f.is_cancelled)', 'count(*)')} AS pct_cancelled
FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id"""

NULL_PROFILE_SQL = _B + """
SELECT count(*) AS total_registros, 0::BIGINT AS customer_key_null, 0::BIGINT AS product_key_null,
       0::BIGINT AS seller_key_null, count(*) FILTER (WHERE price IS NULL) AS price_null,
       count(*) FILTER (WHERE review_score IS NULL) AS review_score_null
FROM item_fact"""

SCORE_DISTRIBUTION_SQL = _B + f"""
SELECT review_score, count(*) AS cantidad,
       {_pct('count(*)', '(SELECT count(*) FROM item_fact WHERE review_score IS NOT NULL)')} AS porcentaje
FROM item_fact WHERE review_score IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"""

TOP_CUSTOMERS_SQL = _B + f"""
SELECT c.customer_unique_id, c.customer_city, c.customer_state, c.customer_region,
       count(DISTINCT f.order_id) AS num_orders, CAST(sum(f.total_order_value) {_MONEY} AS total_spent,
       {_r2_mean('f.total_order_value')} AS avg_order_value, {_r2_mean('f.review_score')} AS avg_rating,
       min(f.day) AS first_purchase, max(f.day) AS last_purchase,
       CAST(datediff('day', min(f.day), max(f.day)) AS INTEGER) AS customer_lifetime_days
FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id
GROUP BY 1, 2, 3, 4 ORDER BY sum(f.total_order_value) DESC, 1, 2, 3 LIMIT 20"""


V_SALES_BY_STATE_SQL = _B + f"""
SELECT c.customer_state, c.customer_region, count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.total_order_value) {_MONEY} AS total_revenue, {_mean('f.total_order_value')} AS avg_order_value,
       {_mean('f.delivery_time_days')} AS avg_delivery_time
FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id GROUP BY 1, 2 ORDER BY total_revenue DESC"""

V_TOP_PRODUCTS_BY_CATEGORY_SQL = _B + f"""
SELECT dp.product_category_name_english, count(DISTINCT f.order_id) AS orders_count,
       CAST(sum(f.total_order_value) {_MONEY} AS total_revenue, {_mean('f.review_score')} AS avg_rating
FROM item_fact f JOIN dim_products dp ON dp.product_id = f.product_id GROUP BY 1 ORDER BY total_revenue DESC"""

V_SALES_TREND_SQL = _B + f"""
SELECT CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, monthname(day) AS month_name, count(DISTINCT order_id) AS total_orders,
       CAST(sum(total_order_value) {_MONEY} AS total_revenue, {_mean('total_order_value')} AS avg_order_value,
       CAST(sum(price) {_MONEY} AS total_product_value, CAST(sum(freight_value) {_MONEY} AS total_freight_value
FROM item_fact GROUP BY 1, 2, 3, 4 ORDER BY 1, 3"""

MV_MONTHLY_SALES_SQL = _B + f"""
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, monthname(day) AS month_name,
       count(DISTINCT order_id) AS total_orders, CAST(sum(total_order_value) {_MONEY} AS total_revenue,
       {_mean('total_order_value')} AS avg_order_value
FROM item_fact GROUP BY 1, 2, 3 ORDER BY 1, 2"""

CATEGORY_SALES_BY_MONTH_SQL = _B + f"""
SELECT CAST(year(f.day) AS INTEGER) AS year, CAST(month(f.day) AS INTEGER) AS month, monthname(f.day) AS month_name,
       dp.product_category_name_english, count(DISTINCT f.order_id) AS num_orders,
       CAST(sum(f.price) {_MONEY} AS total_revenue, {_mean('f.price')} AS avg_price,
       {_mean('f.review_score')} AS avg_rating
FROM item_fact f JOIN dim_products dp ON dp.product_id = f.product_id
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, total_revenue DESC"""

DELIVERY_BY_SELLER_STATE_SQL = _B + f"""
SELECT s.seller_state, s.seller_region, count(DISTINCT f.order_id) AS num_orders,
       {_r2_mean('f.delivery_time_days')} AS avg_delivery_days, count(*) FILTER (WHERE f.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE f.is_delayed)', 'count(*)')} AS pct_delayed,
       {_r2_mean('f.review_score')} AS avg_rating
FROM item_fact f JOIN dim_sellers_b s ON s.seller_id = f.seller_id
WHERE f.delivery_time_days IS NOT NULL GROUP BY 1, 2 ORDER BY num_orders DESC"""

TOP_SELLERS_SQL = _B + f"""
SELECT s.seller_id, s.seller_state, s.seller_region, count(DISTINCT f.order_id) AS num_orders,
       count(DISTINCT f.product_id) AS num_products, CAST(sum(f.total_order_value) {_MONEY} AS total_revenue,
       {_mean('f.total_order_value')} AS avg_order_value, {_mean('f.review_score')} AS avg_rating,
       {_mean('f.delivery_time_days')} AS avg_delivery_days, count(*) FILTER (WHERE f.is_delayed) AS delayed_orders,
       {_pct('count(*) FILTER (WHERE f.is_delayed)', 'count(*)')} AS pct_delayed
FROM item_fact f JOIN dim_sellers_b s ON s.seller_id = f.seller_id
GROUP BY 1, 2, 3 HAVING count(DISTINCT f.order_id) >= 10 ORDER BY total_revenue DESC, 1 LIMIT 50"""

REGION_SUMMARY_SQL = _A + f"""
SELECT {_REGION.format(s='cu.customer_state')} AS region, count(DISTINCT v.order_id) AS orders,
       'R$ ' || format('{{:,.2f}}', sum(v.order_total_value)) AS revenue,
       CAST(CAST(CAST((2 * CAST(round(sum(v.review_score) * 100) AS HUGEINT) + count(v.review_score))
                      // (2 * count(v.review_score)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS VARCHAR)
         AS avg_review_score
FROM valid v JOIN clean_customers_f cu ON cu.customer_id = v.customer_id
GROUP BY 1 ORDER BY sum(v.order_total_value) DESC"""

INGEST_CUSTOMERS_SQL = _with(_CLEAN) + """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM cust_raw QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1"""

INGEST_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, {_ts('order_purchase_timestamp')}, {_ts('order_approved_at')},
       {_ts('order_delivered_carrier_date')}, {_ts('order_delivered_customer_date')},
       {_ts('order_estimated_delivery_date')}
FROM order_headers"""

INGEST_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, {_ts('shipping_limit_date')}, price, freight_value
FROM order_items"""

INGEST_ORDER_REVIEWS_SQL = _with(_CLEAN) + """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM (SELECT * EXCLUDE (review_creation_date, review_answer_timestamp), """ + _ts("review_creation_date") + ", " + \
    _ts("review_answer_timestamp") + """ FROM rev_first)"""

V_ORDERS_COMPLETE_SQL = _with(_CLEAN) + f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
       {_ts('o.order_purchase_timestamp').replace(' AS o.order_purchase_timestamp', ' AS order_purchase_timestamp')},
       {_ts('o.order_delivered_customer_date').replace(' AS o.', ' AS ')},
       {_ts('o.order_estimated_delivery_date').replace(' AS o.', ' AS ')}
FROM order_headers o
JOIN (SELECT * FROM cust_raw QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1) c
  ON c.customer_id = o.customer_id"""

V_ORDER_ITEMS_DETAIL_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.seller_id, i.price, i.freight_value,
       CAST(i.price + i.freight_value AS DECIMAL(11,2)) AS total_value
FROM order_items i JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p
  ON p.product_id = i.product_id"""

LOAD_HISTORY_SQL = """
SELECT etl_id, etl_name, start_time, end_time,
       CAST(date_diff('second', start_time, end_time) AS DOUBLE) / 60 AS duration_minutes, status, records_processed
FROM etl_runs ORDER BY etl_id DESC LIMIT 10"""

# Tables whose surrogate keys are open: their rows without the key columns.
DIM_CUSTOMERS_ROWS_SQL = _with(_CLEAN) + f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       {_REGION.format(s='customer_state')} AS customer_region
FROM clean_customers_f"""

DIM_PRODUCTS_ROWS_SQL = _A + """
SELECT * FROM dim_products"""

DIM_GEOLOCATION_ROWS_SQL = f"""
SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       trim(lower(geolocation_city), {_WS}) AS geolocation_city, upper(geolocation_state) AS geolocation_state,
       {_REGION.format(s='upper(geolocation_state)')} AS geolocation_region
FROM geolocation"""

FCT_SALES_MONTHLY_ROWS_SQL = _B + f"""
SELECT product_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(count(*) AS INTEGER) AS total_quantity, CAST(sum(price) AS DECIMAL(12,2)) AS total_revenue,
       CAST(sum(freight_value) AS DECIMAL(12,2)) AS total_freight,
       CAST(CAST((2 * CAST(round(sum(price) * 100) AS HUGEINT) + count(price)) // (2 * count(price))
                 AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price,
       CAST(count(DISTINCT order_id) AS INTEGER) AS num_orders
FROM item_fact GROUP BY 1, 2, 3"""

FCT_CUSTOMER_SUMMARY_ROWS_SQL = _B + """
SELECT customer_id, CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(sum(total_order_value) AS DECIMAL(12,2)) AS total_spent,
       CAST(CAST((2 * CAST(round(sum(total_order_value) * 100) AS HUGEINT) + count(DISTINCT order_id))
                 // (2 * count(DISTINCT order_id)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_order_value,
       min(day) AS first_purchase_date, max(day) AS last_purchase_date,
       CAST(datediff('day', min(day), max(day)) AS INTEGER) AS customer_lifetime_days,
       CAST(CAST((2 * sum(review_score) * 100 + count(review_score)) // (2 * count(review_score)) AS DECIMAL(38,0))
            / 100 AS DECIMAL(3,2)) AS avg_review_score,
       count(DISTINCT order_id) > 1 AS is_repeat_customer
FROM item_fact GROUP BY 1"""



def _constraint_sql() -> str:
    """Violations per declared rule, as one UNION ALL over the raw tables."""
    from mercadia.plans.quality import FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS

    parts = []
    for table, key in PRIMARY_KEYS.items():
        all_set = " AND ".join(f"{k} IS NOT NULL" for k in key)
        tup = ", ".join(key)
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{','.join(key)}' AS column_name, "
            f"CAST(count(*) - count(DISTINCT ({tup}, 0)) FILTER (WHERE {all_set}) AS BIGINT) AS violations "
            f"FROM {table}"
        )
        for col in key + NOT_NULL.get(table, []):
            parts.append(
                f"SELECT '{table}', 'not_null', '{col}', CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) "
                f"FROM {table}"
            )
    for table, cols in NOT_NULL.items():
        if table not in PRIMARY_KEYS:
            for col in cols:
                parts.append(
                    f"SELECT '{table}', 'not_null', '{col}', CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) "
                    f"FROM {table}"
                )
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{col}', CAST(count(*) AS BIGINT) FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        )
    for table, cols in MAX_LENGTHS.items():
        for col, n in cols.items():
            parts.append(
                f"SELECT '{table}', 'max_length', '{col}', "
                f"CAST(count(*) FILTER (WHERE length({col}) > {n}) AS BIGINT) FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _constraint_sql()


# The two facts with their surrogate keys replaced by the natural values they stand for.
FCT_ORDERS_NATURAL_SQL = _A + """
SELECT f.order_id, f.customer_id,
       CASE WHEN f.first_product IN (SELECT product_id FROM dim_products) THEN f.first_product END AS product_id,
       CASE WHEN f.first_seller IN (SELECT seller_id FROM clean_sellers) THEN f.first_seller END AS seller_id,
       c.full_date AS purchase_date, f.order_status, f.items_count, f.total_items_price, f.total_freight,
       f.total_payment, f.order_total_value, f.max_installments, f.payment_type, f.review_score,
       f.delivery_time_days, f.estimated_delivery_time_days, f.is_delayed, f.delay_days
FROM fact f JOIN calendar c ON c.date_key = f.purchase_date_key"""

FCT_ORDER_ITEMS_NATURAL_SQL = _B + """
SELECT customer_id, product_id, seller_id, purchase_date_key,
       CAST(strftime(order_approved_at, '%Y%m%d') AS INTEGER) AS approval_date_key,
       CAST(strftime(order_delivered_carrier_date, '%Y%m%d') AS INTEGER) AS carrier_date_key,
       delivery_date_key, order_id, order_item_id, price, freight_value, CAST(payment_value AS DECIMAL(10,2)),
       total_order_value, delivery_time_days, estimated_delivery_time_days, delivery_delay_days, review_score,
       is_delayed, is_cancelled
FROM item_fact"""


COHORT_BY_FIRST_PURCHASE_SQL = _B + f"""
, per_person AS (
  SELECT c.customer_unique_id, min(f.day) AS first_day, sum(f.total_order_value) AS spent
  FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id GROUP BY 1
)
SELECT CAST(year(first_day) AS INTEGER) AS cohort_year, CAST(month(first_day) AS INTEGER) AS cohort_month,
       count(*) AS cohort_size, CAST(sum(spent) {_MONEY} AS total_revenue,
       {_r2_ratio('sum(spent)', 'count(*)')} AS revenue_per_customer
FROM per_person GROUP BY 1, 2 ORDER BY 1, 2"""

COHORT_RETENTION_SQL = _B + """
, person_months AS (
  SELECT c.customer_unique_id AS person, CAST(date_trunc('month', f.day) AS DATE) AS month,
         sum(f.total_order_value) AS spent
  FROM item_fact f JOIN dim_customers_b c ON c.customer_id = f.customer_id GROUP BY 1, 2
), firsts AS (
  SELECT person, min(month) AS cohort FROM person_months GROUP BY 1
), latest AS (
  SELECT max(month) AS last_month FROM person_months
), grid AS (
  SELECT cohort, size, CAST(unnest(generate_series(cohort, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT cohort, count(*) AS size FROM firsts GROUP BY 1), latest
), seen AS (
  SELECT cohort, month, count(*) AS active, sum(spent) AS revenue
  FROM person_months JOIN firsts USING (person) GROUP BY 1, 2
)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       size AS cohort_size, coalesce(active, 0) AS active_customers, coalesce(active, 0) / size AS retention_rate,
       CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY cohort ORDER BY month) AS DOUBLE) / size AS lifetime_value
FROM grid LEFT JOIN seen USING (cohort, month) ORDER BY 1, 2"""

INGEST_GEOLOCATION_SQL = """
SELECT *, TIMESTAMP '2018-11-01 00:00:00' AS created_at FROM geolocation"""
INGEST_PRODUCTS_SQL = "SELECT * FROM products"
INGEST_SELLERS_SQL = "SELECT * FROM sellers"
INGEST_ORDER_PAYMENTS_SQL = "SELECT * FROM order_payments"
INGEST_CATEGORY_TRANSLATION_SQL = "SELECT * FROM category_translation"

DIM_SELLERS_ROWS_SQL = _with(_CLEAN) + f"""
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
       {_REGION.format(s='seller_state')} AS seller_region
FROM clean_sellers"""

_HISTORY = """, TIMESTAMP '2018-11-01 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to,
       true AS is_current"""

DIM_CUSTOMERS_VERSIONED_ROWS_SQL = DIM_CUSTOMERS_ROWS_SQL.replace(
    "AS customer_region\nFROM clean_customers_f", "AS customer_region" + _HISTORY + "\nFROM clean_customers_f"
)
DIM_SELLERS_VERSIONED_ROWS_SQL = DIM_SELLERS_ROWS_SQL.replace(
    "AS seller_region\nFROM clean_sellers", "AS seller_region" + _HISTORY + "\nFROM clean_sellers"
)
DIM_PRODUCTS_VERSIONED_ROWS_SQL = _A + """
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
       product_category_name_english, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       CAST(product_volume_cm3 AS INTEGER) AS product_volume_cm3, product_size AS product_weight_category""" + \
    _HISTORY + """
FROM dim_products"""


MV_EXECUTIVE_DASHBOARD_SQL = _A + """
, cents AS (
  SELECT count(DISTINCT order_id) AS orders, sum(order_total_value) AS revenue,
         CAST(round(sum(order_total_value) * 100) AS HUGEINT) AS revenue_cents, count(order_total_value) AS n,
         count(DISTINCT customer_id) AS customers,
         CAST(round(sum(review_score) * 100) AS HUGEINT) AS review_cents, count(review_score) AS rn
  FROM valid
),
delivered AS (
  SELECT count(*) AS dn, count(*) FILTER (WHERE is_delayed) AS late FROM fact WHERE order_status = 'delivered'
)
SELECT 'Total Orders' AS metric_name, CAST(orders AS VARCHAR) AS metric_value, 'count' AS metric_type FROM cents
UNION ALL
SELECT 'Total Revenue', 'R$ ' || format('{:,.2f}', revenue), 'currency' FROM cents
UNION ALL
SELECT 'Average Order Value',
       'R$ ' || CAST(CAST(CAST((2 * revenue_cents + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS VARCHAR),
       'currency' FROM cents
UNION ALL
SELECT 'Unique Customers', CAST(customers AS VARCHAR), 'count' FROM cents
UNION ALL
SELECT 'Average Review Score',
       CAST(CAST(CAST((2 * review_cents + rn) // (2 * rn) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS VARCHAR),
       'rating' FROM cents
UNION ALL
SELECT 'On-Time Delivery Rate',
       CAST(CAST(CAST((2000 * (dn - late) + dn) // (2 * dn) AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS VARCHAR) || '%',
       'percentage' FROM delivered"""

_SQL = {
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_sellers": CLEAN_SELLERS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_order_payments": CLEAN_ORDER_PAYMENTS_SQL,
    "clean_order_reviews": CLEAN_ORDER_REVIEWS_SQL,
    "order_item_rollup": ORDER_ITEM_ROLLUP_SQL,
    "order_payment_rollup": ORDER_PAYMENT_ROLLUP_SQL,
    "order_review_rollup": ORDER_REVIEW_ROLLUP_SQL,
    "delivery_metrics": DELIVERY_METRICS_SQL,
    "dim_date": DIM_DATE_SQL,
    "mv_sales_by_month": MV_SALES_BY_MONTH_SQL,
    "mv_sales_by_region": MV_SALES_BY_REGION_SQL,
    "mv_delivery_analysis": MV_DELIVERY_ANALYSIS_SQL,
    "mv_payment_analysis": MV_PAYMENT_ANALYSIS_SQL,
    "mv_customer_recurrence": MV_CUSTOMER_RECURRENCE_SQL,
    "mv_top_products": MV_TOP_PRODUCTS_SQL,
    "mv_seller_performance": MV_SELLER_PERFORMANCE_SQL,
    "mv_product_categories": MV_PRODUCT_CATEGORIES_SQL,
    "warehouse_kpis": WAREHOUSE_KPIS_SQL,
    "fact_statistics": FACT_STATISTICS_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "payment_type_distribution": PAYMENT_TYPE_DISTRIBUTION_SQL,
    "top5_categories": TOP5_CATEGORIES_SQL,
    "sales_by_year_month": SALES_BY_YEAR_MONTH_SQL,
    "sales_by_weekday": SALES_BY_WEEKDAY_SQL,
    "sales_by_season": SALES_BY_SEASON_SQL,
    "category_analysis": CATEGORY_ANALYSIS_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "customer_value_by_state": CUSTOMER_VALUE_BY_STATE_SQL,
    "v_seller_performance": V_SELLER_PERFORMANCE_SQL,
    "delivery_by_customer_region": DELIVERY_BY_CUSTOMER_REGION_SQL,
    "rating_analysis": RATING_ANALYSIS_SQL,
    "delay_vs_rating": DELAY_VS_RATING_SQL,
    "repeat_customer_segments": REPEAT_CUSTOMER_SEGMENTS_SQL,
    "cohort_revenue": COHORT_REVENUE_SQL,
    "business_kpis": BUSINESS_KPIS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "v_sales_by_state": V_SALES_BY_STATE_SQL,
    "v_top_products_by_category": V_TOP_PRODUCTS_BY_CATEGORY_SQL,
    "v_sales_trend": V_SALES_TREND_SQL,
    "mv_monthly_sales": MV_MONTHLY_SALES_SQL,
    "category_sales_by_month": CATEGORY_SALES_BY_MONTH_SQL,
    "delivery_by_seller_state": DELIVERY_BY_SELLER_STATE_SQL,
    "top_sellers": TOP_SELLERS_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "ingest_customers": INGEST_CUSTOMERS_SQL,
    "ingest_orders": INGEST_ORDERS_SQL,
    "ingest_order_items": INGEST_ORDER_ITEMS_SQL,
    "ingest_order_reviews": INGEST_ORDER_REVIEWS_SQL,
    "v_orders_complete": V_ORDERS_COMPLETE_SQL,
    "v_order_items_detail": V_ORDER_ITEMS_DETAIL_SQL,
    "load_history": LOAD_HISTORY_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "cohort_by_first_purchase": COHORT_BY_FIRST_PURCHASE_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "mv_executive_dashboard": MV_EXECUTIVE_DASHBOARD_SQL,
    "ingest_geolocation": INGEST_GEOLOCATION_SQL,
    "ingest_products": INGEST_PRODUCTS_SQL,
    "ingest_sellers": INGEST_SELLERS_SQL,
    "ingest_order_payments": INGEST_ORDER_PAYMENTS_SQL,
    "ingest_category_translation": INGEST_CATEGORY_TRANSLATION_SQL,
}

# Query name -> (SQL of its rows without surrogate keys, key columns to leave out).
_KEYLESS = {
    "dim_customers": (DIM_CUSTOMERS_ROWS_SQL, ["customer_key"]),
    "dim_products": (DIM_PRODUCTS_ROWS_SQL, ["product_key"]),
    "dim_sellers": (DIM_SELLERS_ROWS_SQL, ["seller_key"]),
    "dim_customers_versioned": (DIM_CUSTOMERS_VERSIONED_ROWS_SQL, ["customer_key"]),
    "dim_products_versioned": (DIM_PRODUCTS_VERSIONED_ROWS_SQL, ["product_key"]),
    "dim_sellers_versioned": (DIM_SELLERS_VERSIONED_ROWS_SQL, ["seller_key"]),
    "dim_geolocation": (DIM_GEOLOCATION_ROWS_SQL, ["geolocation_key"]),
    "fct_sales_monthly": (FCT_SALES_MONTHLY_ROWS_SQL, ["sales_monthly_key", "product_key"]),
    "fct_customer_summary": (FCT_CUSTOMER_SUMMARY_ROWS_SQL, ["customer_summary_key", "customer_key"]),
}


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text (DuckDB dialect)."""
    return dict(_SQL)


def reference_sql_natural_facts() -> dict[str, str]:
    """Fact name -> SQL of the fact with natural values in place of its keys."""
    return {"fct_orders": FCT_ORDERS_NATURAL_SQL, "fct_order_items": FCT_ORDER_ITEMS_NATURAL_SQL}


def reference_sql_without_keys() -> dict[str, tuple[str, list[str]]]:
    """Query name -> (SQL of its rows without surrogate keys, key columns).

    For tables whose key values are open: compare the other columns.
    """
    return dict(_KEYLESS)
