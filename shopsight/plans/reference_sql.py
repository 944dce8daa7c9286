"""Reference SQL (DuckDB dialect) stating what the batch reports return.

Each constant is a single query over views named after the source tables
(``invoice_lines``).  Tests run them in DuckDB on the same Parquet files and
compare with the Spark results.  They are single-machine statements of the
semantics, written for clarity rather than speed.
"""

from __future__ import annotations

# Fact lines, valid sales and the cutoff, shared by the statements below.
_BASE = """
fact AS (
    SELECT invoice, stock_code, description, customer_id, invoice_ts, quantity, price,
           CAST(quantity AS DECIMAL(38,0)) * price AS total_price,
           CASE WHEN left(invoice, 1) IN ('C', 'c') THEN 1 ELSE 0 END AS is_cancelled
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND price > 0
),
sales AS (
    SELECT * FROM fact WHERE is_cancelled = 0 AND quantity > 0
),
cut AS (
    SELECT max(invoice_ts) AS max_ts,
           CAST(max(invoice_ts) AS DATE) - 90 AS cutoff_date,
           CAST(CAST(max(invoice_ts) AS DATE) - 90 AS TIMESTAMP) AS cutoff_ts
    FROM fact
)"""

# RFM features, quantile scores, personas and labels (ends with the ``gold`` table).
GOLD_CTES = _BASE + """,
rfm AS (
    SELECT s.customer_id,
           CAST((epoch_us(c.cutoff_ts) - epoch_us(max(s.invoice_ts))) // 86400000000 AS INTEGER) AS recency,
           CAST(count(DISTINCT s.invoice) AS BIGINT) AS frequency,
           CAST(round(sum(s.total_price), 2) AS DOUBLE) AS monetary
    FROM sales s, cut c
    WHERE s.invoice_ts < c.cutoff_ts
    GROUP BY s.customer_id, c.cutoff_ts
),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency) AS rr,
           row_number() OVER (ORDER BY frequency, customer_id) AS fr,
           rank() OVER (ORDER BY monetary) AS mr
    FROM rfm
),
binned AS (
    SELECT customer_id, recency, frequency, monetary,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS rb,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS fb,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS mb
    FROM ranked
),
scored AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(6 - rb AS INTEGER) AS r_score, CAST(fb AS INTEGER) AS f_score, CAST(mb AS INTEGER) AS m_score
    FROM binned
),
segmented AS (
    SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
           CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment,
           CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score_sum,
           CASE
               WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
               WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
               WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
               WHEN r_score >= 3 AND f_score = 2 THEN 'Promising / Potential'
               WHEN r_score = 2 AND f_score >= 3 THEN 'At Risk'
               WHEN r_score = 1 AND f_score >= 4 THEN 'Can''t Lose Them'
               WHEN r_score = 2 AND f_score <= 2 THEN 'About to Sleep'
               WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating / Lost'
               ELSE 'Others / Need Attention'
           END AS persona
    FROM scored
),
holdout AS (
    SELECT s.customer_id,
           CAST(count(DISTINCT s.invoice) AS BIGINT) AS holdout_orders,
           CAST(round(sum(s.total_price), 2) AS DOUBLE) AS holdout_monetary
    FROM sales s, cut c
    WHERE s.invoice_ts >= c.cutoff_ts
    GROUP BY s.customer_id
),
gold AS (
    SELECT g.*,
           CAST(coalesce(h.holdout_orders, 0) AS BIGINT) AS holdout_orders,
           CAST(coalesce(h.holdout_monetary, 0.0) AS DOUBLE) AS holdout_monetary,
           CASE WHEN coalesce(h.holdout_orders, 0) = 0 THEN 1 ELSE 0 END AS is_churned
    FROM segmented g LEFT JOIN holdout h ON g.customer_id = h.customer_id
)"""

FACT_ORDERS = "WITH" + _BASE + "\nSELECT * FROM fact"

VALID_SALES = "WITH" + _BASE + """
SELECT invoice, stock_code, description, customer_id, invoice_ts, quantity, price, total_price AS amount
FROM sales"""

DIM_CUSTOMER = """
SELECT customer_id, country, min(invoice_ts) AS first_acquisition_ts
FROM invoice_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id, country"""

DIM_PRODUCT = """
SELECT stock_code,
       max(description COLLATE "binary") AS description,
       -- exact half-away-from-zero rounding of the mean, in units of 1e-4
       sign(s) * ((abs(s) + 50 * n) // (100 * n)) / 100.0 AS avg_unit_price
FROM (
    SELECT stock_code, description, price,
           CAST(sum(price) OVER (PARTITION BY stock_code) * 10000 AS HUGEINT) AS s,
           count(price) OVER (PARTITION BY stock_code) AS n
    FROM invoice_lines
    WHERE stock_code IS NOT NULL
)
GROUP BY stock_code, s, n"""

QUALITY_AUDIT = """
SELECT count(*) AS total_raw_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_rows,
       count(*) FILTER (WHERE left(invoice, 1) IN ('C', 'c')) AS cancelled_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND price > 0 AND quantity > 0
                        AND NOT coalesce(left(invoice, 1) IN ('C', 'c'), false)) AS valid_sales_rows
FROM invoice_lines"""

CUTOFF_DATE = "WITH" + _BASE + "\nSELECT max_ts, cutoff_date FROM cut"

FIRST_PURCHASE = "WITH" + _BASE + """
SELECT customer_id, min(invoice_ts) AS first_purchase_ts,
       CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS cohort_month
FROM sales GROUP BY customer_id"""

_COHORT = _BASE + """,
firsts AS (
    SELECT customer_id, CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS cohort_month
    FROM sales GROUP BY customer_id
),
lines AS (
    SELECT s.customer_id, s.invoice, s.invoice_ts,
           CAST(date_trunc('month', s.invoice_ts) AS DATE) AS order_month, f.cohort_month
    FROM sales s JOIN firsts f USING (customer_id)
),
cells AS (
    SELECT *, CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)
                   AS INTEGER) AS cohort_index
    FROM lines
),
activity AS (
    SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS active_customers
    FROM cells GROUP BY cohort_month, cohort_index
),
retention AS (
    SELECT a.*, max(CASE WHEN cohort_index = 0 THEN active_customers END)
                    OVER (PARTITION BY cohort_month) AS cohort_size
    FROM activity a
)"""

ASSIGN_COHORTS = "WITH" + _COHORT + """
SELECT customer_id, invoice, invoice_ts, order_month, cohort_month, cohort_index FROM cells"""

COHORT_RETENTION = "WITH" + _COHORT + """
SELECT cohort_month, cohort_index, active_customers, cohort_size,
       CAST(active_customers AS DOUBLE) / cohort_size AS retention
FROM retention"""

COHORT_MATRIX = "WITH" + _COHORT + """
SELECT cohort_month,
""" + ",\n".join(
    f"       max(CASE WHEN cohort_index = {k} THEN CAST(active_customers AS DOUBLE) / cohort_size END) AS m_{k}"
    for k in range(25)
) + """
FROM retention GROUP BY cohort_month"""

HOLDOUT_ACTIVITY = "WITH" + GOLD_CTES + "\nSELECT * FROM holdout"

WINDOW_SPLIT_SALES = "WITH" + _BASE + """
SELECT s.customer_id, s.invoice, s.invoice_ts, s.total_price AS amount,
       CASE WHEN s.invoice_ts < c.cutoff_ts THEN 'observation' ELSE 'holdout' END AS "window"
FROM sales s, cut c"""

RFM_FEATURES = "WITH" + GOLD_CTES + "\nSELECT * FROM rfm"

SEGMENTED = "WITH" + GOLD_CTES + "\nSELECT * FROM segmented"

GOLD = "WITH" + GOLD_CTES + "\nSELECT * FROM gold"

CUSTOMER_SEGMENTS_SUMMARY = "WITH" + GOLD_CTES + """
SELECT r_score, f_score, count(*) AS customers, min(persona) AS persona
FROM segmented GROUP BY r_score, f_score"""

LABEL_BALANCE = "WITH" + GOLD_CTES + """
SELECT count(*) AS customers, CAST(coalesce(sum(is_churned), 0) AS BIGINT) AS churned,
       CAST(sum(is_churned) AS DOUBLE) / nullif(count(*), 0) AS churn_rate
FROM gold"""

PERSONA_DISTRIBUTION = "WITH" + GOLD_CTES + """
SELECT persona, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM segmented GROUP BY persona"""

CHURN_BY_PERSONA = "WITH" + GOLD_CTES + """
SELECT persona, count(*) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
       CAST(sum(is_churned) AS DOUBLE) / count(*) AS churn_rate
FROM gold GROUP BY persona"""

MODEL_INPUTS = "WITH" + GOLD_CTES + """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score_sum, persona,
       is_churned, holdout_monetary
FROM gold"""

SPEND_TRAINING_SET = "WITH" + GOLD_CTES + """
SELECT customer_id, holdout_monetary, ln(1 + holdout_monetary) AS log_spend
FROM gold WHERE holdout_monetary > 0"""

STANDARDIZE_FEATURES = "WITH" + GOLD_CTES + """,
stats AS (
    SELECT """ + ",\n           ".join(
    f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}"
    for c in ("recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score_sum")
) + """
    FROM gold
)
SELECT customer_id,
""" + ",\n".join(
    f"       (CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS z_{c}"
    for c in ("recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score_sum")
) + """
FROM gold, stats"""

ONE_HOT_PERSONA = "WITH" + GOLD_CTES + """,
cats AS (
    SELECT persona AS indicator FROM gold GROUP BY persona
    ORDER BY persona COLLATE "binary" OFFSET 1
)
SELECT g.customer_id, c.indicator, CASE WHEN g.persona = c.indicator THEN 1 ELSE 0 END AS value
FROM gold g, cats c"""

BALANCED_WEIGHTS = "WITH" + GOLD_CTES + """,
classes AS (
    SELECT is_churned, count(*) AS nc FROM gold GROUP BY is_churned
)
SELECT g.customer_id, g.is_churned,
       CAST((SELECT sum(nc) FROM classes) AS DOUBLE) / ((SELECT count(*) FROM classes) * c.nc) AS weight
FROM gold g JOIN classes c USING (is_churned)"""

LABEL_BALANCE_BY_SPLIT = "WITH" + GOLD_CTES + """,
sizes AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE is_churned = 1) AS n1,
           count(*) FILTER (WHERE is_churned = 0) AS n0
    FROM gold
),
quota AS (
    SELECT n, n1, n0, CAST(ceil(n * 2 / 10.0) AS BIGINT) AS t FROM sizes
),
shares AS (
    SELECT *, (t * n1) // n AS q1, (t * n0) // n AS q0,
           (t * n1) % n AS r1, (t * n0) % n AS r0
    FROM quota
),
tests AS (
    SELECT *, q1 + CASE WHEN t - q1 - q0 > 0 AND r1 > r0 THEN 1 ELSE 0 END AS test1,
              q0 + CASE WHEN t - q1 - q0 > 0 AND r0 >= r1 THEN 1 ELSE 0 END AS test0
    FROM shares
)
SELECT 'test' AS split, test1 + test0 AS customers, test1 AS churned,
       CAST(test1 AS DOUBLE) / nullif(test1 + test0, 0) AS churn_rate FROM tests
UNION ALL
SELECT 'train', n - test1 - test0, n1 - test1,
       CAST(n1 - test1 AS DOUBLE) / nullif(n - test1 - test0, 0) FROM tests"""

FEATURE_DENSITY = "WITH" + GOLD_CTES + """,
vals AS (
    SELECT 'recency' AS feature, CAST(recency AS DOUBLE) AS v FROM rfm
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
    UNION ALL SELECT 'monetary', monetary FROM rfm
),
params AS (
    SELECT feature, count(*) AS n, min(v) AS lo, max(v) AS hi,
           stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM vals GROUP BY feature HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
grid AS (
    SELECT p.feature, g.point,
           CASE WHEN g.point = 200 THEN p.hi ELSE (g.point - 1) * ((p.hi - p.lo) / 199) + p.lo END AS x,
           p.n, p.h
    FROM params p, range(1, 201) g(point)
)
SELECT g.feature, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) / (g.h * sqrt(2 * pi())) / g.n AS density
FROM grid g JOIN vals v USING (feature)
GROUP BY g.feature, g.point, g.x, g.n, g.h"""

AUDIT_LONG = "UNPIVOT (" + QUALITY_AUDIT + """
) ON total_raw_rows, missing_customer_rows, cancelled_rows, valid_sales_rows
INTO NAME measure VALUE row_count"""

MERGED_SHEETS = """
WITH copies AS (
    SELECT * EXCLUDE (sheet), sheet, count(*) AS n FROM invoice_lines GROUP BY ALL
),
most AS (
    SELECT * EXCLUDE (sheet, n), max(n) AS n FROM copies GROUP BY ALL
)
SELECT * EXCLUDE (n, k) FROM (SELECT *, unnest(range(n)) AS k FROM most)"""

MATCHED_CANCELLATIONS = "WITH" + _BASE + """,
cancelled AS (
    SELECT *, row_number() OVER () AS line FROM fact WHERE is_cancelled = 1
),
best AS (
    SELECT c.line, max({'t': s.invoice_ts, 'i': s.invoice}) AS sale
    FROM cancelled c JOIN sales s
      ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
     AND s.invoice_ts <= c.invoice_ts AND s.quantity >= abs(c.quantity)
    GROUP BY c.line
)
SELECT c.customer_id, c.invoice, c.stock_code, c.invoice_ts, c.quantity, c.total_price,
       b.sale.i AS sale_invoice, b.sale.t AS sale_ts
FROM cancelled c LEFT JOIN best b USING (line)"""

PRODUCT_SALES = "WITH" + _BASE + """,
texts AS (
    SELECT stock_code, max(description COLLATE "binary") AS description FROM invoice_lines GROUP BY stock_code
)
SELECT f.stock_code, CAST(date_trunc('month', f.invoice_ts) AS DATE) AS order_month, any_value(t.description) AS description,
       coalesce(sum(total_price) FILTER (WHERE is_cancelled = 0 AND quantity > 0), 0) AS sales_revenue,
       coalesce(sum(total_price) FILTER (WHERE is_cancelled = 1), 0) AS cancelled_revenue,
       coalesce(sum(total_price), 0) AS net_revenue
FROM fact f LEFT JOIN texts t ON f.stock_code = t.stock_code
GROUP BY 1, 2"""

REPEAT_PURCHASES = "WITH" + GOLD_CTES + """,
invoices AS (
    SELECT customer_id, invoice, min(invoice_ts) AS start_ts FROM sales GROUP BY ALL
),
steps AS (
    SELECT customer_id, epoch_us(start_ts) - epoch_us(lag(start_ts) OVER (PARTITION BY customer_id ORDER BY start_ts)) AS us FROM invoices
),
gaps AS (
    SELECT persona, customer_id, us // 86400000000 AS days
    FROM segmented LEFT JOIN (SELECT * FROM steps WHERE us IS NOT NULL) USING (customer_id)
),
own AS (
    SELECT persona, customer_id, median(days) AS days FROM gaps GROUP BY ALL
)
SELECT g.*, o.repeat_customers, o.median_customer_days
FROM (SELECT persona, count(days) AS intervals, median(days) AS median_days FROM gaps GROUP BY persona) g
JOIN (SELECT persona, count(days) AS repeat_customers, median(days) AS median_customer_days FROM own GROUP BY persona) o
USING (persona)"""

CROSS_SELL = "WITH" + GOLD_CTES + """,
bought AS (
    SELECT DISTINCT invoice, customer_id, stock_code FROM sales
    WHERE regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?')
),
baskets AS (SELECT DISTINCT invoice, stock_code FROM bought),
sizes AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY ALL),
companions AS (
    SELECT a.stock_code, b.stock_code AS companion, count(*) / any_value(s.n) AS confidence
    FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code
    JOIN sizes s ON s.stock_code = a.stock_code
    GROUP BY a.stock_code, b.stock_code HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY a.stock_code ORDER BY confidence DESC, companion) <= 10
),
owned AS (
    SELECT DISTINCT customer_id, stock_code FROM bought JOIN segmented USING (customer_id)
    WHERE persona IN ('Loyal Customers', 'Promising / Potential')
),
offers AS (
    SELECT customer_id, companion AS stock_code, max(confidence) AS score
    FROM owned JOIN companions USING (stock_code) GROUP BY ALL
)
SELECT customer_id, stock_code, score,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank
FROM offers ANTI JOIN owned USING (customer_id, stock_code)
QUALIFY rank <= 3"""

QUERIES = {
    "audit_long": AUDIT_LONG,
    "merge_overlapping_sheets": MERGED_SHEETS,
    "match_cancellations": MATCHED_CANCELLATIONS,
    "sql_product_sales": PRODUCT_SALES,
    "repeat_purchase_interval": REPEAT_PURCHASES,
    "cross_sell_job": CROSS_SELL,
    "fact_orders": FACT_ORDERS,
    "valid_sales": VALID_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "build_warehouse": QUALITY_AUDIT,
    "cutoff_date": CUTOFF_DATE,
    "first_purchase": FIRST_PURCHASE,
    "assign_cohorts": ASSIGN_COHORTS,
    "cohort_retention_job": COHORT_RETENTION,
    "cohort_matrix": COHORT_MATRIX,
    "holdout_activity": HOLDOUT_ACTIVITY,
    "window_split_sales": WINDOW_SPLIT_SALES,
    "rfm_feature_job": RFM_FEATURES,
    "rfm_segmentation_job": SEGMENTED,
    "holdout_labels_job": GOLD,
    "customer_segments_summary": CUSTOMER_SEGMENTS_SUMMARY,
    "label_balance": LABEL_BALANCE,
    "persona_distribution": PERSONA_DISTRIBUTION,
    "churn_by_persona": CHURN_BY_PERSONA,
    "model_inputs": MODEL_INPUTS,
    "spend_training_set": SPEND_TRAINING_SET,
    "standardize_features": STANDARDIZE_FEATURES,
    "one_hot_persona": ONE_HOT_PERSONA,
    "balanced_weights": BALANCED_WEIGHTS,
    "label_balance_by_split": LABEL_BALANCE_BY_SPLIT,
    "feature_density": FEATURE_DENSITY,
}
