"""The typing of ``schema.py`` written as DuckDB SQL, for checking reports independently.

The reports' SQL statements start from these two common table expressions over
the raw ``sales_lines`` and ``rep_calls`` tables.
"""

from __future__ import annotations

MONTH_LABEL_REGEX = "^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"
CALL_DATE_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def rounded(expr: str, digits: int) -> str:
    """Round half to even at ``digits`` decimals on doubles, clearing negative zero."""
    scale = 10**digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale} + 0.0)"


NORMALIZED_SALES = f"""
sales AS (
    SELECT
        row_seq, file_name, customer, segment, city, product_group, product_pack,
        month_label, quarter_label,
        TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
        quantity, net_sales,
        CASE WHEN regexp_matches(month_label, '{MONTH_LABEL_REGEX}')
             THEN CAST(strptime(month_label, '%b-%Y') AS DATE) END AS month_start
    FROM sales_lines
)"""

NORMALIZED_CALLS = f"""
calls_ts AS (
    SELECT
        row_seq, file_name, customer,
        CASE WHEN regexp_matches(created_at, '{CALL_DATE_REGEX}')
             THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
        call_type, status, duration, product_1, product_2, product_3
    FROM rep_calls
),
calls AS (
    SELECT *,
        strftime(created_at, '%b-%Y') AS month_label,
        'Q' || CAST(quarter(created_at) AS VARCHAR) || '-' || strftime(created_at, '%Y') AS quarter_label,
        CAST(year(created_at) AS INTEGER) AS year,
        CAST(date_trunc('month', created_at) AS DATE) AS month_start
    FROM calls_ts
)"""

NORMALIZE_SALES = f"WITH {NORMALIZED_SALES} SELECT * FROM sales"

NORMALIZE_CALLS = f"WITH {NORMALIZED_CALLS} SELECT * FROM calls"


def with_tables(body: str, sales: bool = True, calls: bool = False) -> str:
    """Prefix ``body`` (which may continue the WITH list after a comma) with the typed tables."""
    parts = []
    if sales:
        parts.append(NORMALIZED_SALES)
    if calls:
        parts.append(NORMALIZED_CALLS)
    return "WITH " + ",".join(parts) + body
