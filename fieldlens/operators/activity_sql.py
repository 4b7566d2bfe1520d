"""Call activity results written as DuckDB SQL over the raw tables.

Segment and city lookups are written as literal row-level joins of calls to
distinct (customer, attribute) pairs, so they check the pre-aggregated Spark
plans independently.
"""

from __future__ import annotations

from fieldlens.sources.schema_sql import rounded, with_tables

_COVERAGE = f"""
call_side AS (SELECT count(*) AS calls, count(DISTINCT customer) AS called FROM rep_calls),
sales_side AS (SELECT count(DISTINCT customer) AS customers FROM sales_lines),
coverage AS (
    SELECT calls, called AS called_customers, customers,
           CASE WHEN customers > 0 THEN {rounded("called / customers * 100", 1)} ELSE 0.0 END AS coverage_pct
    FROM call_side, sales_side
)"""

CALL_COVERAGE = f"WITH {_COVERAGE} SELECT * FROM coverage"

_DURATION = """
duration AS (
    SELECT CAST(trunc(sum(duration)) AS BIGINT) AS total_minutes,
           CASE WHEN count(duration) > 0 THEN CAST(sum(duration) AS DOUBLE) / count(duration) END AS mean_minutes
    FROM rep_calls
)"""

CALL_DURATION = f"WITH {_DURATION} SELECT * FROM duration"

MONTHLY_CALLS_BY_TYPE = with_tables(""",
months AS (SELECT DISTINCT month_start FROM calls WHERE month_start IS NOT NULL),
types AS (SELECT DISTINCT call_type FROM calls WHERE call_type IS NOT NULL),
cells AS (
    SELECT month_start, call_type, count(*) AS n FROM calls
    WHERE month_start IS NOT NULL AND call_type IS NOT NULL GROUP BY 1, 2
)
SELECT m.month_start, t.call_type, coalesce(c.n, 0) AS calls
FROM months m CROSS JOIN types t
LEFT JOIN cells c ON c.month_start = m.month_start AND c.call_type = t.call_type
""", sales=False, calls=True)


def _mix(column: str) -> str:
    return f"""
SELECT {column}, count(*) AS calls,
       {rounded("count(*) / sum(count(*)) OVER () * 100", 1)} AS share_pct
FROM rep_calls WHERE {column} IS NOT NULL GROUP BY 1
"""


CALL_TYPE_MIX = _mix("call_type")
CALL_STATUS_MIX = _mix("status")

_MENTIONS = """
mentions AS (
    SELECT product, count(*) AS mentions FROM (
        SELECT product_1 AS product FROM rep_calls
        UNION ALL SELECT product_2 FROM rep_calls
        UNION ALL SELECT product_3 FROM rep_calls
    ) WHERE product IS NOT NULL GROUP BY 1
)"""

PRODUCT_MENTIONS = f"WITH {_MENTIONS} SELECT * FROM mentions"

TOP_MENTIONED_PRODUCT = f"WITH {_MENTIONS} SELECT * FROM mentions ORDER BY mentions DESC, product LIMIT 1"

_TOP_CALLED = """
called AS (SELECT customer, count(*) AS calls FROM rep_calls WHERE customer IS NOT NULL GROUP BY 1),
top_called AS (
    SELECT CAST(row_number() OVER (ORDER BY calls DESC, customer) AS INTEGER) AS rank, customer, calls
    FROM called
)"""

TOP_CUSTOMERS_BY_CALLS = f"WITH {_TOP_CALLED} SELECT * FROM top_called WHERE rank <= 20"

CALLS_BY_SEGMENT = f"""
WITH pairs AS (SELECT DISTINCT customer, segment FROM sales_lines),
yielded AS (
    SELECT coalesce(p.segment, 'unsegmented') AS segment
    FROM rep_calls c LEFT JOIN pairs p ON c.customer IS NOT DISTINCT FROM p.customer
)
SELECT segment, count(*) AS calls, {rounded("count(*) / sum(count(*)) OVER () * 100", 1)} AS share_pct
FROM yielded GROUP BY 1
"""

TOP_CALL_CITIES = """
WITH pairs AS (SELECT DISTINCT customer, city FROM sales_lines WHERE city IS NOT NULL),
per_city AS (
    SELECT p.city, count(*) AS calls
    FROM rep_calls c JOIN pairs p ON c.customer IS NOT DISTINCT FROM p.customer
    GROUP BY 1
),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY calls DESC, city) AS INTEGER) AS rank, city, calls FROM per_city)
SELECT * FROM ranked WHERE rank <= 15
"""

TOP_CALLED_SEGMENT_MIX = f"""
WITH {_TOP_CALLED},
pairs AS (SELECT DISTINCT customer, segment FROM sales_lines),
yielded AS (
    SELECT coalesce(p.segment, 'unsegmented') AS segment
    FROM rep_calls c
    JOIN top_called t ON t.rank <= 20 AND c.customer = t.customer
    LEFT JOIN pairs p ON c.customer IS NOT DISTINCT FROM p.customer
)
SELECT segment, count(*) AS calls FROM yielded GROUP BY 1
"""

ACTIVITY_REPORT_KPIS = f"""
WITH {_COVERAGE}, {_DURATION}, {_MENTIONS}
SELECT c.calls, c.called_customers, c.customers, c.coverage_pct,
       (SELECT product FROM mentions ORDER BY mentions DESC, product LIMIT 1) AS top_mentioned_product,
       d.total_minutes, d.mean_minutes
FROM coverage c, duration d
"""
