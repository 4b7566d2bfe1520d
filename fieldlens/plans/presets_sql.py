"""Preset headline figures written as DuckDB SQL: every preset joined to the raw rows it selects.

The statements apply each preset's filters to the rows literally (a join on
the wildcard conditions), independently of the cell matching of ``presets.py``.
"""

from __future__ import annotations

from fieldlens.sources.schema_sql import rounded, with_tables

_SALES_MATCH = """
    (p.year IS NULL OR p.year = s.year)
    AND (p.quarter_label IS NULL OR p.quarter_label = s.quarter_label)
    AND (p.month_label IS NULL OR p.month_label = s.month_label)
    AND (p.product_group IS NULL OR p.product_group = s.product_group)
    AND (p.product_pack IS NULL OR p.product_pack = s.product_pack)
    AND (p.segment IS NULL OR p.segment = s.segment)
    AND (p.city IS NULL OR p.city = s.city)"""

_CALLS_MATCH = """
    (p.call_month IS NULL OR p.call_month = c.month_label)
    AND (p.call_status IS NULL OR p.call_status = c.status)"""

_MATCHED = f""",
preset_sales AS (SELECT p.preset_id, s.* FROM filter_presets p JOIN sales s ON {_SALES_MATCH}),
preset_calls AS (SELECT p.preset_id, c.* FROM filter_presets p JOIN calls c ON {_CALLS_MATCH})"""

PRESET_SALES_KPIS = with_tables(f"""{_MATCHED},
totals AS (
    SELECT preset_id, coalesce(sum(net_sales), 0) AS ns, trunc(coalesce(sum(quantity), 0)) AS q, count(*) AS tx
    FROM preset_sales GROUP BY 1
),
by_product AS (
    SELECT preset_id, product_group, coalesce(sum(net_sales), 0) AS v
    FROM preset_sales WHERE product_group IS NOT NULL GROUP BY 1, 2
),
top AS (
    SELECT preset_id, product_group FROM (
        SELECT *, row_number() OVER (PARTITION BY preset_id ORDER BY v DESC, product_group) AS k FROM by_product
    ) WHERE k = 1
)
SELECT p.preset_id, CAST(coalesce(ns, 0) AS DOUBLE) AS net_sales, CAST(coalesce(q, 0) AS BIGINT) AS units,
       coalesce(tx, 0) AS transactions, top.product_group AS top_product
FROM filter_presets p LEFT JOIN totals USING (preset_id) LEFT JOIN top USING (preset_id)
""", calls=True)

PRESET_ACTIVITY_KPIS = with_tables(f"""{_MATCHED},
per_preset AS (
    SELECT preset_id, count(*) AS calls, count(DISTINCT customer) AS called,
           sum(duration) AS ds, count(duration) AS dc
    FROM preset_calls GROUP BY 1
),
customers AS (SELECT count(DISTINCT customer) AS customers FROM sales_lines)
SELECT p.preset_id, coalesce(calls, 0) AS calls, coalesce(called, 0) AS called_customers, customers,
       CASE WHEN customers > 0 THEN {rounded("coalesce(called, 0) / customers * 100", 1)} ELSE 0.0 END AS coverage_pct,
       CAST(trunc(ds) AS BIGINT) AS total_minutes,
       CASE WHEN dc > 0 THEN CAST(ds AS DOUBLE) / dc END AS mean_minutes
FROM filter_presets p LEFT JOIN per_preset USING (preset_id), customers
""", calls=True)

PRESET_CORRELATION_KPIS = with_tables(f"""{_MATCHED},
sales_totals AS (
    SELECT preset_id, customer, coalesce(sum(net_sales), 0) AS s
    FROM preset_sales WHERE customer IS NOT NULL GROUP BY 1, 2
),
call_counts AS (
    SELECT preset_id, customer, count(*) AS calls FROM preset_calls WHERE customer IS NOT NULL GROUP BY 1, 2
),
overall AS (
    SELECT p.preset_id,
           CASE WHEN coalesce(nc, 0) > 0 THEN CAST(coalesce(ns, 0) AS DOUBLE) / nc ELSE 0.0 END AS global_roi
    FROM filter_presets p
    LEFT JOIN (SELECT preset_id, sum(net_sales) AS ns FROM preset_sales GROUP BY 1) USING (preset_id)
    LEFT JOIN (SELECT preset_id, count(*) AS nc FROM preset_calls GROUP BY 1) USING (preset_id)
),
roi AS (
    SELECT preset_id, customer, calls, CAST(s AS DOUBLE) AS net_sales,
           {rounded("CAST(s AS DOUBLE) / calls", 0)} AS roi
    FROM call_counts JOIN sales_totals USING (preset_id, customer)
),
stats AS (
    SELECT r.preset_id, count(*) AS n, count(*) FILTER (WHERE r.roi > o.global_roi) AS above,
           covar_samp(calls, net_sales) AS cv, stddev_samp(calls) * stddev_samp(net_sales) AS sd
    FROM roi r JOIN overall o USING (preset_id) GROUP BY 1
),
rated AS (
    SELECT o.preset_id, coalesce(n, 0) AS customers, coalesce(above, 0) AS above, o.global_roi,
           CASE WHEN n >= 3 AND sd > 0 THEN {rounded("cv / sd", 2)} END AS r
    FROM overall o LEFT JOIN stats USING (preset_id)
)
SELECT preset_id, customers, above, global_roi, r,
       CASE WHEN abs(r) > 0.6 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate' ELSE 'weak' END AS strength
FROM rated
""", calls=True)

PRESET_VISIT_PRESSURE = with_tables(f"""{_MATCHED},
months AS (SELECT DISTINCT preset_id, month_start FROM preset_sales WHERE month_start IS NOT NULL),
ranked AS (
    SELECT preset_id, month_start, row_number() OVER (PARTITION BY preset_id ORDER BY month_start DESC) AS k
    FROM months
),
pair AS (
    SELECT preset_id, max(CASE WHEN k = 1 THEN month_start END) AS l, max(CASE WHEN k = 2 THEN month_start END) AS pm
    FROM ranked GROUP BY 1 HAVING max(k) >= 2
),
sums AS (
    SELECT s.preset_id, s.segment, s.customer,
           coalesce(sum(CASE WHEN s.month_start = pair.l THEN s.net_sales END), 0) AS lt,
           coalesce(sum(CASE WHEN s.month_start = pair.pm THEN s.net_sales END), 0) AS pt
    FROM preset_sales s
    JOIN pair USING (preset_id)
    JOIN filter_presets f USING (preset_id)
    WHERE s.segment IS NOT NULL AND s.customer IS NOT NULL AND s.month_start IN (pair.l, pair.pm)
      AND (f.focus_segment IS NULL OR s.segment = f.focus_segment)
    GROUP BY 1, 2, 3
),
call_counts AS (
    SELECT preset_id, customer, count(*) AS calls FROM preset_calls WHERE customer IS NOT NULL GROUP BY 1, 2
)
SELECT preset_id, segment, customer, coalesce(calls, 0) AS calls,
       CASE WHEN pt > 0 THEN {rounded("CAST(lt - pt AS DOUBLE) / CAST(pt AS DOUBLE) * 100", 1)} ELSE 0.0 END
           AS growth_pct
FROM sums LEFT JOIN call_counts USING (preset_id, customer)
""", calls=True)
