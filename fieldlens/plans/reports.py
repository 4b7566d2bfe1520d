"""The three dashboard reports as single plans.

Each headline-card function returns one row built from one-row aggregates.
``dashboard_refresh`` recomputes every card, chart series and table of the
three reports for one filter selection and returns them in one long table,
so a caller runs a single Spark job per refresh instead of one per widget.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.operators import activity, effectiveness, filters, sales


def best_of(df: DataFrame, key: str, metric: str) -> DataFrame:
    """One row holding the ``key`` and ``metric`` of the largest non-null ``metric``
    (ties to the smallest key), or nulls when there is none.

    A global ``min_by`` aggregate always yields exactly one row, which keeps the
    headline rows whole when a breakdown is empty.
    """
    ranked = df.where(F.col(metric).isNotNull())
    best = F.min_by(F.struct(F.col(key).alias("k"), F.col(metric).alias("v")), F.struct(-F.col(metric), F.col(key)))
    return ranked.agg(best.alias("best")).select(F.col("best.k").alias(key), F.col("best.v").alias(metric))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Place one-row frames side by side; each side is a single aggregated row."""
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.crossJoin(F.broadcast(frame))
    return combined


def sales_report_kpis(sales_filtered: DataFrame, sales_all: DataFrame) -> DataFrame:
    """Totals and top product of the filtered sales, and the latest monthly growth of all sales."""
    totals = sales.sales_totals(sales_filtered)
    top = best_of(sales.sales_by_product(sales_filtered), "product_group", "net_sales").select(
        F.col("product_group").alias("top_product"),
        F.coalesce(F.col("net_sales"), F.lit(0.0)).alias("top_product_sales"),
    )
    growth = sales.latest_month_growth(sales_all).select(
        F.col("month_start").alias("last_month"), F.col("prev_month_start").alias("prev_month"), "growth_pct"
    )
    return _one_row(totals, top, growth)


def activity_report_kpis(calls: DataFrame, sales_all: DataFrame) -> DataFrame:
    """Calls and coverage, the most presented product, and call durations."""
    coverage = activity.call_coverage(calls, sales_all)
    top = best_of(activity.product_mentions(calls), "product", "mentions").select(
        F.col("product").alias("top_mentioned_product")
    )
    duration = activity.call_duration(calls)
    return _one_row(coverage, top, duration)


def correlation_report_kpis(sales_filtered: DataFrame, calls: DataFrame) -> DataFrame:
    """Global sales per call, best segment and call type, correlation and customers above the global figure."""
    summary = effectiveness.roi_summary(sales_filtered, calls)
    seg = best_of(effectiveness.segment_roi(sales_filtered, calls), "segment", "roi").select(
        F.col("segment").alias("best_segment"), F.col("roi").alias("best_segment_roi")
    )
    typ = best_of(effectiveness.call_type_roi(sales_filtered, calls), "call_type", "roi").select(
        F.col("call_type").alias("best_call_type"), F.col("roi").alias("best_call_type_roi")
    )
    return _one_row(summary, seg, typ).select(
        "global_roi", "best_segment", "best_segment_roi", "best_call_type", "best_call_type_roi", "r", "strength", "customers", "above"
    )


@dataclass(frozen=True)
class FilterSelection:
    """One dashboard filter selection; ``None`` leaves a filter unset."""

    year: int | None = None
    quarter: str | None = None
    month: str | None = None
    product: str | None = None
    pack: str | None = None
    segment: str | None = None
    city: str | None = None
    call_month: str | None = None
    call_status: str | None = None
    focus_segment: str | None = None

    @classmethod
    def from_preset(cls, preset) -> FilterSelection:
        """The selection saved in one ``filter_presets`` row (a ``Row`` or a mapping)."""
        values = preset.asDict() if hasattr(preset, "asDict") else dict(preset)
        return cls(
            year=values.get("year"),
            quarter=values.get("quarter_label"),
            month=values.get("month_label"),
            product=values.get("product_group"),
            pack=values.get("product_pack"),
            segment=values.get("segment"),
            city=values.get("city"),
            call_month=values.get("call_month"),
            call_status=values.get("call_status"),
            focus_segment=values.get("focus_segment"),
        )


def _as_rows(report: str, item: str, df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Serialize one result as (report, item, position, row) with each row as JSON."""
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    if order:
        position = F.row_number().over(Window.orderBy(*order))
    else:
        position = F.lit(None).cast("int")
    return df.select(
        F.lit(report).alias("report"), F.lit(item).alias("item"), position.alias("position"), payload.alias("row")
    )


def dashboard_refresh(sales_all: DataFrame, calls_all: DataFrame, selection: FilterSelection) -> DataFrame:
    """Every card, chart series and table of the three reports for one selection.

    Returns ``(report, item, position, row)`` rows, ``row`` being one result row
    as JSON and ``position`` its display order for ranked lists. The sales
    report uses the filtered sales (growth figures use all sales); the activity
    report sets the filtered calls against all sales; the third report uses both
    filtered views. Ranked lists are at most a few dozen rows; grids and
    scorecards are returned unordered with their keys.
    """
    s = filters.filter_sales(
        sales_all,
        year=selection.year,
        quarter=selection.quarter,
        month=selection.month,
        product=selection.product,
        pack=selection.pack,
        segment=selection.segment,
        city=selection.city,
    )
    c = filters.filter_calls(calls_all, month=selection.call_month, status=selection.call_status)
    roi = effectiveness.customer_roi(s, c)
    profiles = effectiveness.customer_profiles(roi)
    parts = [
        _as_rows("sales", "kpis", sales_report_kpis(s, sales_all)),
        _as_rows("sales", "monthly_sales_by_product", sales.monthly_sales_by_product(s)),
        _as_rows("sales", "monthly_quantity_by_product", sales.monthly_quantity_by_product(s)),
        _as_rows("sales", "sales_by_segment", sales.sales_by_segment(s)),
        _as_rows("sales", "top_customers_by_sales", sales.top_customers_by_sales(s), ["rank"]),
        _as_rows("sales", "top_cities_by_sales", sales.top_cities_by_sales(s), ["rank"]),
        _as_rows("sales", "product_quadrants", sales.with_quadrant(sales.product_momentum(sales_all))),
        _as_rows("activity", "kpis", activity_report_kpis(c, sales_all)),
        _as_rows("activity", "monthly_calls_by_type", activity.monthly_calls_by_type(c)),
        _as_rows("activity", "call_type_mix", activity.call_type_mix(c)),
        _as_rows("activity", "calls_by_segment", activity.calls_by_segment(c, sales_all)),
        _as_rows("activity", "call_status_mix", activity.call_status_mix(c)),
        _as_rows("activity", "top_customers_by_calls", activity.top_customers_by_calls(c), ["rank"]),
        _as_rows("activity", "product_mentions", activity.product_mentions(c)),
        _as_rows("activity", "top_called_segment_mix", activity.top_called_segment_mix(c, sales_all)),
        _as_rows("activity", "top_call_cities", activity.top_call_cities(c, sales_all), ["rank"]),
        _as_rows("correlation", "kpis", correlation_report_kpis(s, c)),
        _as_rows("correlation", "segment_roi", effectiveness.segment_roi(s, c)),
        _as_rows("correlation", "call_type_roi", effectiveness.call_type_roi(s, c)),
        _as_rows("correlation", "customer_roi", roi),
        _as_rows(
            "correlation", "visit_pressure", effectiveness.visit_pressure(s, c, selection.focus_segment)
        ),
        _as_rows("correlation", "high_potential_customers", effectiveness.high_potential_customers(profiles), ["rank"]),
        _as_rows("correlation", "top_performers", effectiveness.top_performers(profiles), ["rank"]),
        _as_rows("correlation", "customer_scorecard", profiles),
        _as_rows("correlation", "roi_matrix", effectiveness.roi_matrix(s, c)),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined
