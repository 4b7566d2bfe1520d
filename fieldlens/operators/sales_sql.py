"""Sales report and filter results written as DuckDB SQL over the raw tables.

Each constant is one statement whose rows should equal the matching operator's
output; the tests run both and compare them.
"""

from __future__ import annotations

from fieldlens.sources.schema_sql import rounded, with_tables

FILTER_SALES = with_tables("""
SELECT row_seq, customer, product_group, net_sales
FROM sales
WHERE year = 2024 AND product_group = 'VELORAX'
""")

FILTER_CALLS = with_tables("""
SELECT row_seq, customer, status, month_label
FROM calls
WHERE month_label = 'Mar-2025' AND status = 'Submitted'
""", sales=False, calls=True)


def _text_domain(dimension: str, column: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, value,
       CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT {column} AS value FROM sales WHERE {column} IS NOT NULL)
"""


SALES_FILTER_DOMAINS = with_tables(
    """
SELECT 'year' AS dimension, CAST(year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT year FROM sales WHERE year IS NOT NULL)
UNION ALL
SELECT 'month', month_label, CAST(row_number() OVER (ORDER BY month_start) AS INTEGER)
FROM (SELECT DISTINCT month_label, month_start FROM sales WHERE month_start IS NOT NULL)
UNION ALL"""
    + _text_domain("quarter", "quarter_label")
    + "UNION ALL"
    + _text_domain("product", "product_group")
    + "UNION ALL"
    + _text_domain("pack", "product_pack")
    + "UNION ALL"
    + _text_domain("segment", "segment")
    + "UNION ALL"
    + _text_domain("city", "city")
)

CALL_FILTER_DOMAINS = with_tables("""
SELECT 'month' AS dimension, month_label AS value,
       CAST(row_number() OVER (ORDER BY month_start) AS INTEGER) AS position
FROM (SELECT DISTINCT month_label, month_start FROM calls WHERE month_start IS NOT NULL)
UNION ALL
SELECT 'status', status, CAST(row_number() OVER (ORDER BY status) AS INTEGER)
FROM (SELECT DISTINCT status FROM calls WHERE status IS NOT NULL)
""", sales=False, calls=True)

MONTH_AXIS = with_tables("""
SELECT month_start, strftime(month_start, '%b-%Y') AS month_label,
       CAST(row_number() OVER (ORDER BY month_start) AS INTEGER) AS position
FROM (SELECT DISTINCT month_start FROM sales WHERE month_start IS NOT NULL)
""")

SALES_TOTALS = with_tables("""
SELECT CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales,
       CAST(trunc(coalesce(sum(quantity), 0)) AS BIGINT) AS units,
       count(*) AS transactions
FROM sales
""")


def _sales_by(column: str) -> str:
    return with_tables(f"""
SELECT {column}, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales
FROM sales WHERE {column} IS NOT NULL GROUP BY {column}
""")


SALES_BY_PRODUCT = _sales_by("product_group")
SALES_BY_SEGMENT = _sales_by("segment")


def _monthly_by_product(measure: str) -> str:
    return with_tables(f""",
months AS (SELECT DISTINCT month_start FROM sales WHERE month_start IS NOT NULL),
products AS (SELECT DISTINCT product_group FROM sales WHERE product_group IS NOT NULL),
cells AS (
    SELECT month_start, product_group, sum({measure}) AS v FROM sales
    WHERE month_start IS NOT NULL AND product_group IS NOT NULL GROUP BY 1, 2
)
SELECT m.month_start, p.product_group, CAST(coalesce(c.v, 0) AS DOUBLE) AS {measure}
FROM months m CROSS JOIN products p
LEFT JOIN cells c ON c.month_start = m.month_start AND c.product_group = p.product_group
""")


MONTHLY_SALES_BY_PRODUCT = _monthly_by_product("net_sales")
MONTHLY_QUANTITY_BY_PRODUCT = _monthly_by_product("quantity")

TOP_PRODUCT = with_tables("""
SELECT product_group, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales
FROM sales WHERE product_group IS NOT NULL GROUP BY 1
ORDER BY net_sales DESC, product_group LIMIT 1
""")


def _top_by_sales(column: str, n: int) -> str:
    return with_tables(f""",
totals AS (
    SELECT {column}, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales
    FROM sales WHERE {column} IS NOT NULL GROUP BY 1
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, {column}) AS INTEGER) AS rank, {column}, net_sales
    FROM totals
)
SELECT * FROM ranked WHERE rank <= {n}
""")


TOP_CUSTOMERS_BY_SALES = _top_by_sales("customer", 20)
TOP_CITIES_BY_SALES = _top_by_sales("city", 20)

_LAST_TWO_MONTHS = """
monthly AS (
    SELECT month_start, sum(net_sales) AS total FROM sales WHERE month_start IS NOT NULL GROUP BY 1
),
ranked_months AS (SELECT *, row_number() OVER (ORDER BY month_start DESC) AS k FROM monthly),
pair AS (
    SELECT max(CASE WHEN k = 1 THEN month_start END) AS l,
           max(CASE WHEN k = 2 THEN month_start END) AS p,
           max(CASE WHEN k = 1 THEN total END) AS lt,
           max(CASE WHEN k = 2 THEN total END) AS pt
    FROM ranked_months
)"""

LATEST_MONTH_GROWTH = with_tables(f""",{_LAST_TWO_MONTHS}
SELECT CASE WHEN p IS NOT NULL THEN l END AS month_start,
       p AS prev_month_start,
       CASE WHEN p IS NOT NULL AND pt > 0
            THEN CAST(lt - pt AS DOUBLE) / CAST(pt AS DOUBLE) * 100 END AS growth_pct
FROM pair
""")

_MOMENTUM = f"""{_LAST_TWO_MONTHS},
per_product AS (
    SELECT product_group,
           coalesce(sum(CASE WHEN month_start = l THEN net_sales END), 0) AS lt,
           coalesce(sum(CASE WHEN month_start = p THEN net_sales END), 0) AS pt,
           max(CASE WHEN month_start = l THEN 1 ELSE 0 END) AS sold
    FROM sales, pair
    WHERE product_group IS NOT NULL AND pair.p IS NOT NULL AND month_start IN (pair.l, pair.p)
    GROUP BY 1
),
listed AS (SELECT * FROM per_product WHERE sold = 1),
grown AS (
    SELECT product_group, lt,
           CASE WHEN pt > 0 THEN {rounded("CAST(lt - pt AS DOUBLE) / CAST(pt AS DOUBLE) * 100", 1)}
                ELSE 0.0 END AS growth_pct,
           CASE WHEN sum(lt) OVER () > 0
                THEN {rounded("CAST(lt AS DOUBLE) / CAST(sum(lt) OVER () AS DOUBLE) * 100", 1)}
                ELSE 0.0 END AS share_pct
    FROM listed
),
gapped AS (
    SELECT *,
           CAST(round((count(*) OVER () * CAST(growth_pct AS DECIMAL(20, 1))
                       - sum(CAST(growth_pct AS DECIMAL(20, 1))) OVER ()) * 10) AS BIGINT) AS n10,
           count(*) OVER () AS k
    FROM grown
),
halved AS (
    SELECT *, CAST(floor(n10 / k) AS BIGINT) AS q FROM gapped
),
momentum AS (
    SELECT product_group, CAST(lt AS DOUBLE) AS net_sales, growth_pct, share_pct,
           (CASE WHEN 2 * (n10 - q * k) > k THEN q + 1
                 WHEN 2 * (n10 - q * k) < k THEN q
                 WHEN abs(q) % 2 = 1 THEN q + 1
                 ELSE q END) / 10.0 + 0.0 AS gap_to_mean
    FROM halved
)"""

PRODUCT_MOMENTUM = with_tables(f""",{_MOMENTUM}
SELECT product_group, net_sales, growth_pct, share_pct, gap_to_mean FROM momentum
""")

PRODUCT_QUADRANTS = with_tables(f""",{_MOMENTUM}
SELECT product_group, growth_pct, gap_to_mean,
       CASE WHEN growth_pct >= 0 AND gap_to_mean >= 0 THEN 'growing_above_mean'
            WHEN growth_pct < 0 AND gap_to_mean >= 0 THEN 'declining_above_mean'
            WHEN growth_pct >= 0 AND gap_to_mean < 0 THEN 'growing_below_mean'
            ELSE 'declining_below_mean' END AS quadrant
FROM momentum
""")

FORMAT_PERCENT = with_tables(f""",{_MOMENTUM}
SELECT product_group, growth_pct, printf('%+.1f%%', {rounded("growth_pct", 1)}) AS label FROM momentum
""")

FORMAT_AMOUNT = with_tables(f""",
totals AS (
    SELECT customer, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS v
    FROM sales WHERE customer IS NOT NULL GROUP BY 1
)
SELECT customer, v AS net_sales,
       CASE WHEN v >= 1000000 THEN printf('%.1fM€', {rounded("v / 1e6", 1)})
            WHEN v >= 1000 THEN printf('%.0fK€', {rounded("v / 1e3", 0)})
            ELSE printf('%.0f€', {rounded("v", 0)}) END AS label
FROM totals
""")

SALES_REPORT_KPIS = with_tables(f""",{_LAST_TWO_MONTHS},
totals AS (
    SELECT CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales,
           CAST(trunc(coalesce(sum(quantity), 0)) AS BIGINT) AS units,
           count(*) AS transactions
    FROM sales
),
by_product AS (
    SELECT product_group, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS v
    FROM sales WHERE product_group IS NOT NULL GROUP BY 1
),
top AS (SELECT product_group, v FROM by_product ORDER BY v DESC, product_group LIMIT 1)
SELECT t.net_sales, t.units, t.transactions,
       (SELECT product_group FROM top) AS top_product,
       coalesce((SELECT v FROM top), 0.0) AS top_product_sales,
       CASE WHEN pair.p IS NOT NULL THEN pair.l END AS last_month,
       pair.p AS prev_month,
       CASE WHEN pair.p IS NOT NULL AND pair.pt > 0
            THEN CAST(pair.lt - pair.pt AS DOUBLE) / CAST(pair.pt AS DOUBLE) * 100 END AS growth_pct
FROM totals t, pair
""")
