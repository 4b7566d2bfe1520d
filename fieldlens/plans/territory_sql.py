"""Per-territory reports written as DuckDB SQL, joining raw rows to their workbook's territory."""

from __future__ import annotations

from fieldlens.sources.schema_sql import rounded

TERRITORY_KPIS = f"""
WITH s AS (
    SELECT w.territory, coalesce(sum(l.net_sales), 0) AS ns, count(*) AS tx, count(DISTINCT l.customer) AS customers
    FROM sales_lines l JOIN workbooks w USING (file_name) GROUP BY 1
),
c AS (
    SELECT w.territory, count(*) AS calls, count(DISTINCT r.customer) AS called
    FROM rep_calls r JOIN workbooks w USING (file_name) GROUP BY 1
),
territories AS (SELECT territory FROM s UNION SELECT territory FROM c)
SELECT t.territory, CAST(coalesce(ns, 0) AS DOUBLE) AS net_sales, coalesce(tx, 0) AS transactions,
       coalesce(calls, 0) AS calls, coalesce(called, 0) AS called_customers, coalesce(customers, 0) AS customers,
       CASE WHEN coalesce(customers, 0) > 0 THEN {rounded("coalesce(called, 0) / customers * 100", 1)}
            ELSE 0.0 END AS coverage_pct,
       CASE WHEN coalesce(calls, 0) > 0 THEN CAST(coalesce(ns, 0) AS DOUBLE) / calls ELSE 0.0 END AS roi
FROM territories t LEFT JOIN s USING (territory) LEFT JOIN c USING (territory)
"""

TERRITORY_SCORECARDS = f"""
WITH call_counts AS (
    SELECT w.territory, r.customer, count(*) AS calls
    FROM rep_calls r JOIN workbooks w USING (file_name) WHERE r.customer IS NOT NULL GROUP BY 1, 2
),
sales_totals AS (
    SELECT w.territory, l.customer, coalesce(sum(l.net_sales), 0) AS s
    FROM sales_lines l JOIN workbooks w USING (file_name) WHERE l.customer IS NOT NULL GROUP BY 1, 2
),
roi AS (
    SELECT territory, customer, calls, CAST(s AS DOUBLE) AS net_sales,
           {rounded("CAST(s AS DOUBLE) / calls", 0)} AS roi
    FROM call_counts JOIN sales_totals USING (territory, customer)
),
medians AS (
    SELECT territory, median(CAST(calls AS DOUBLE)) AS mc, median(net_sales) AS ms FROM roi GROUP BY 1
)
SELECT territory, customer, calls, net_sales, roi,
       CASE WHEN calls >= mc AND net_sales < ms THEN 'high_potential'
            WHEN calls <= mc AND net_sales >= ms THEN 'top_performer'
            ELSE 'standard' END AS profile
FROM roi JOIN medians USING (territory)
"""
