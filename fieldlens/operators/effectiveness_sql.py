"""Calls-against-sales results written as DuckDB SQL over the raw tables.

``segment_roi``, ``call_type_roi`` and ``roi_matrix`` are written as literal
row-level joins of calls to sales lines (the join fan-out that defines them),
which checks the per-customer pre-aggregation of the Spark plans.
"""

from __future__ import annotations

from fieldlens.sources.schema_sql import rounded, with_tables

_CUSTOMER_ROI = f"""
call_counts AS (SELECT customer, count(*) AS calls FROM rep_calls WHERE customer IS NOT NULL GROUP BY 1),
sales_totals AS (
    SELECT customer, coalesce(sum(net_sales), 0) AS s FROM sales_lines WHERE customer IS NOT NULL GROUP BY 1
),
customer_roi AS (
    SELECT customer, calls, CAST(s AS DOUBLE) AS net_sales,
           {rounded("CAST(s AS DOUBLE) / calls", 0)} AS roi
    FROM call_counts JOIN sales_totals USING (customer)
)"""

_PROFILES = f"""{_CUSTOMER_ROI},
medians AS (SELECT median(CAST(calls AS DOUBLE)) AS mc, median(net_sales) AS ms FROM customer_roi),
profiles AS (
    SELECT customer, calls, net_sales, roi,
           CASE WHEN calls >= mc AND net_sales < ms THEN 'high_potential'
                WHEN calls <= mc AND net_sales >= ms THEN 'top_performer'
                ELSE 'standard' END AS profile
    FROM customer_roi, medians
)"""

_GLOBAL_ROI = """
global_roi AS (
    SELECT CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c ELSE 0.0 END AS roi
    FROM (SELECT coalesce(sum(net_sales), 0) AS s FROM sales_lines),
         (SELECT count(*) AS c FROM rep_calls)
)"""

_CORRELATION = f"""
corr_stats AS (
    SELECT count(*) AS n, covar_samp(calls, net_sales) AS cv,
           stddev_samp(calls) * stddev_samp(net_sales) AS sd
    FROM customer_roi
),
correlation AS (
    SELECT CASE WHEN n >= 3 AND sd > 0 THEN {rounded("cv / sd", 2)} END AS r FROM corr_stats
),
correlation_labelled AS (
    SELECT r, CASE WHEN abs(r) > 0.6 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate' ELSE 'weak' END AS strength
    FROM correlation
)"""

_ABOVE = """
above AS (
    SELECT count(*) AS customers, count(*) FILTER (WHERE c.roi > g.roi) AS above
    FROM customer_roi c, global_roi g
)"""

_SEGMENT_ROI = f"""
first_lines AS (
    SELECT customer, segment, net_sales FROM (
        SELECT customer, segment, net_sales,
               row_number() OVER (PARTITION BY customer ORDER BY row_seq) AS k
        FROM sales_lines
    ) WHERE k = 1
),
segment_taken AS (
    SELECT c.customer, f.segment, f.net_sales
    FROM rep_calls c JOIN first_lines f ON c.customer IS NOT DISTINCT FROM f.customer
),
segment_roi AS (
    SELECT segment, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS sales, count(customer) AS calls,
           CASE WHEN count(customer) > 0
                THEN {rounded("CAST(coalesce(sum(net_sales), 0) AS DOUBLE) / count(customer)", 0)} END AS roi
    FROM segment_taken WHERE segment IS NOT NULL GROUP BY 1
)"""

_CALL_TYPE_ROI = f"""
type_totals AS (
    SELECT customer, coalesce(sum(net_sales), 0) AS s FROM sales_lines WHERE customer IS NOT NULL GROUP BY 1
),
type_taken AS (
    SELECT c.call_type, c.customer, t.s
    FROM rep_calls c LEFT JOIN type_totals t ON c.customer = t.customer
    WHERE c.call_type IS NOT NULL
),
call_type_roi AS (
    SELECT call_type, CAST(coalesce(sum(s), 0) AS DOUBLE) AS sales, count(customer) AS calls,
           CASE WHEN count(customer) > 0
                THEN {rounded("CAST(coalesce(sum(s), 0) AS DOUBLE) / count(customer)", 0)} END AS roi
    FROM type_taken GROUP BY 1
)"""

CUSTOMER_ROI = f"WITH {_CUSTOMER_ROI} SELECT * FROM customer_roi"

CUSTOMER_PROFILES = f"WITH {_PROFILES} SELECT * FROM profiles"

CUSTOMER_SCORECARD = f"WITH {_PROFILES} SELECT * FROM profiles ORDER BY net_sales DESC, customer"

EXPORT_SCORECARD_CSV = CUSTOMER_SCORECARD

SCORECARD_LABELS = f"""
WITH {_PROFILES}
SELECT customer, calls,
       printf('%.1fK€', {rounded("net_sales / 1000", 1)}) AS net_sales,
       printf('%.0f€', {rounded("roi", 0)}) AS roi_per_call,
       profile
FROM profiles
"""

HIGH_POTENTIAL_CUSTOMERS = f"""
WITH {_PROFILES},
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY calls DESC, customer) AS INTEGER) AS rank, customer, calls, net_sales
    FROM profiles WHERE profile = 'high_potential'
)
SELECT * FROM ranked WHERE rank <= 5
"""

TOP_PERFORMERS = f"""
WITH {_PROFILES},
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, customer) AS INTEGER) AS rank, customer, calls, net_sales
    FROM profiles WHERE profile = 'top_performer'
)
SELECT * FROM ranked WHERE rank <= 5
"""

GLOBAL_ROI = f"WITH {_GLOBAL_ROI} SELECT * FROM global_roi"

CALLS_SALES_CORRELATION = f"WITH {_CUSTOMER_ROI}, {_CORRELATION} SELECT * FROM correlation_labelled"

CUSTOMERS_ABOVE_ROI = f"WITH {_CUSTOMER_ROI}, {_GLOBAL_ROI}, {_ABOVE} SELECT * FROM above"

SEGMENT_ROI = f"WITH {_SEGMENT_ROI} SELECT * FROM segment_roi"

CALL_TYPE_ROI = f"WITH {_CALL_TYPE_ROI} SELECT * FROM call_type_roi"

BEST_SEGMENT = f"""
WITH {_SEGMENT_ROI}
SELECT segment, roi FROM segment_roi WHERE roi IS NOT NULL ORDER BY roi DESC, segment LIMIT 1
"""

BEST_CALL_TYPE = f"""
WITH {_CALL_TYPE_ROI}
SELECT call_type, roi FROM call_type_roi WHERE roi IS NOT NULL ORDER BY roi DESC, call_type LIMIT 1
"""

ROI_MATRIX = f"""
SELECT l.segment, c.call_type, count(*) AS pairs,
       CAST(coalesce(sum(l.net_sales), 0) AS DOUBLE) AS sales,
       {rounded("CAST(coalesce(sum(l.net_sales), 0) AS DOUBLE) / count(*)", 0)} AS roi
FROM rep_calls c JOIN sales_lines l ON c.customer IS NOT DISTINCT FROM l.customer
WHERE l.segment IS NOT NULL AND c.call_type IS NOT NULL
GROUP BY 1, 2
"""

VISIT_PRESSURE = with_tables(f""",
months AS (SELECT DISTINCT month_start FROM sales WHERE month_start IS NOT NULL),
ranked_months AS (SELECT month_start, row_number() OVER (ORDER BY month_start DESC) AS k FROM months),
pair AS (
    SELECT max(CASE WHEN k = 1 THEN month_start END) AS l, max(CASE WHEN k = 2 THEN month_start END) AS p
    FROM ranked_months
),
sums AS (
    SELECT segment, customer,
           coalesce(sum(CASE WHEN month_start = l THEN net_sales END), 0) AS lt,
           coalesce(sum(CASE WHEN month_start = p THEN net_sales END), 0) AS pt
    FROM sales, pair
    WHERE segment IS NOT NULL AND customer IS NOT NULL AND pair.p IS NOT NULL AND month_start IN (pair.l, pair.p)
    GROUP BY 1, 2
),
call_counts AS (SELECT customer, count(*) AS calls FROM rep_calls WHERE customer IS NOT NULL GROUP BY 1)
SELECT segment, customer, coalesce(calls, 0) AS calls,
       CASE WHEN pt > 0 THEN {rounded("CAST(lt - pt AS DOUBLE) / CAST(pt AS DOUBLE) * 100", 1)} ELSE 0.0 END
           AS growth_pct
FROM sums LEFT JOIN call_counts USING (customer)
""")

CORRELATION_REPORT_KPIS = f"""
WITH {_CUSTOMER_ROI}, {_GLOBAL_ROI}, {_CORRELATION}, {_ABOVE}, {_SEGMENT_ROI}, {_CALL_TYPE_ROI},
best_segment AS (
    SELECT segment, roi FROM segment_roi WHERE roi IS NOT NULL ORDER BY roi DESC, segment LIMIT 1
),
best_type AS (
    SELECT call_type, roi FROM call_type_roi WHERE roi IS NOT NULL ORDER BY roi DESC, call_type LIMIT 1
)
SELECT g.roi AS global_roi,
       (SELECT segment FROM best_segment) AS best_segment,
       (SELECT roi FROM best_segment) AS best_segment_roi,
       (SELECT call_type FROM best_type) AS best_call_type,
       (SELECT roi FROM best_type) AS best_call_type_roi,
       c.r, c.strength, a.customers, a.above
FROM global_roi g, correlation_labelled c, above a
"""
