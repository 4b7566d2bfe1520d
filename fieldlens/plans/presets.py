"""Headline figures for every saved filter preset at once.

Each ``filter_presets`` row is a dashboard selection: sales filters on year,
quarter, month, product, pack, segment and city, and calls filters on the
calls month and status. A null preset value leaves that filter unset; set
filters are exact equalities, and null data never matches a set filter.

Evaluating the presets one by one would scan the tables once per preset.
Instead the tables are first aggregated into cells keyed by the filter
dimensions (plus the customer where a figure needs it), so each preset is
matched against cells rather than raw lines, and all presets run in one job.

Before that, filter values that no preset names are set to null: they match no
set filter, as null data does, and the cells become few. Each cell is then tagged
with the patterns of set filters (at most 2^k for k filters) whose columns it has
values for, and joined to the presets on the pattern and the set values. That is
an equi-join for preset tables of any size; Spark broadcasts small ones itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.rounding import ratio, round0, round2
from fieldlens.operators.activity import coverage_pct
from fieldlens.operators.common import as_double, exact_sum
from fieldlens.operators.effectiveness import correlation_strength, growth_with_calls, pearson_r

# Preset column -> column of the normalized sales table it filters.
SALES_FILTERS = (
    ("year", "year"),
    ("quarter_label", "quarter_label"),
    ("month_label", "month_label"),
    ("product_group", "product_group"),
    ("product_pack", "product_pack"),
    ("segment", "segment"),
    ("city", "city"),
)

# Preset column -> column of the normalized calls table it filters.
CALLS_FILTERS = (("call_month", "month_label"), ("call_status", "status"))

# Filter values are known by one of so many hashed numbers, which bounds what a plan carries.
VALUE_NUMBERS = 4096


def _value_number(value: Column) -> Column:
    return F.pmod(F.hash(value), F.lit(VALUE_NUMBERS))


def with_filter_values(table: DataFrame, presets: DataFrame, filters: tuple[tuple[str, str], ...]) -> DataFrame:
    """``table`` with a column ``_f_<filter>`` per filter: its value where a preset may name it, else null.

    A value that shares its hashed number with a named one stays too, which costs a cell and no match.
    """
    numbers = [
        F.when(F.col(p).isNotNull(), _value_number(F.col(p).cast(table.schema[d].dataType))).alias(p) for p, d in filters
    ]
    named = presets.select(*numbers).agg(*[F.collect_set(p).alias(p) for p, _ in filters]).first()
    return table.select(
        "*", *[F.when(_value_number(F.col(d)).isin(named[p]), F.col(d)).alias(f"_f_{p}") for p, d in filters]
    )


def _filter_columns(filters: tuple[tuple[str, str], ...]) -> list[str]:
    return [f"_f_{p}" for p, _ in filters]


def match_presets(cells: DataFrame, presets: DataFrame, filters: tuple[tuple[str, str], ...]) -> DataFrame:
    """Pair each cell with every preset whose set filters it satisfies.

    ``cells`` carry the columns of ``with_filter_values``; the result has ``preset_id`` in their place.
    """
    is_set = [F.col(p).isNotNull() for p, _ in filters]
    pattern = sum((F.when(one, F.lit(1 << i)).otherwise(F.lit(0)) for i, one in enumerate(is_set)), F.lit(0))
    side = presets.select("preset_id", pattern.alias("_pattern"), *[F.col(p).alias(f"_p_{p}") for p, _ in filters])
    # At most 2^k distinct patterns, so this list is bounded by the number of filters.
    patterns = [row[0] for row in side.select("_pattern").distinct().collect()]
    has_value = sum(
        (F.when(F.col(f"_f_{p}").isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, (p, _) in enumerate(filters)),
        F.lit(0),
    )
    fitting = F.filter(
        F.array(*map(F.lit, patterns)).cast("array<int>"), lambda one: one.bitwiseAND(F.col("_has_value")) == one
    )
    tagged = cells.withColumn("_has_value", has_value).withColumn("_cell_pattern", F.explode(fitting))
    conditions = [F.col("_cell_pattern") == F.col("_pattern")]
    for i, (p, _) in enumerate(filters):
        is_used = F.col("_cell_pattern").bitwiseAND(F.lit(1 << i)) != 0
        tagged = tagged.withColumn(f"_f_{p}", F.when(is_used, F.col(f"_f_{p}")))
        conditions.append(F.col(f"_f_{p}").eqNullSafe(F.col(f"_p_{p}")))
    joined = tagged.join(side, reduce(lambda a, b: a & b, conditions))
    return joined.select("preset_id", *[c for c in cells.columns if c not in _filter_columns(filters)])


def preset_sales_kpis(presets: DataFrame, sales: DataFrame) -> DataFrame:
    """Per preset over its filtered sales: net sales, units (truncated), lines and top product."""
    named = with_filter_values(sales, presets, SALES_FILTERS)
    cells = named.groupBy(*_filter_columns(SALES_FILTERS), "product_group").agg(
        exact_sum("net_sales").alias("s"), exact_sum("quantity").alias("q"), F.count(F.lit(1)).alias("n")
    )
    matched = match_presets(cells, presets, SALES_FILTERS)
    # Totals and the top product both come from one (preset, product) aggregate.
    by_product = matched.groupBy("preset_id", "product_group").agg(
        exact_sum("s").alias("s"), exact_sum("q").alias("q"), F.sum("n").alias("n")
    )
    per_preset = by_product.groupBy("preset_id").agg(
        exact_sum("s").alias("net_sales"),
        exact_sum("q").alias("units"),
        F.sum("n").alias("transactions"),
        F.min_by(
            F.col("product_group"),
            F.when(F.col("product_group").isNotNull(), F.struct(-F.col("s"), F.col("product_group"))),
        ).alias("top_product"),
    )
    out = presets.select("preset_id").join(per_preset, "preset_id", "left")
    return out.select(
        "preset_id",
        F.coalesce(as_double("net_sales"), F.lit(0.0)).alias("net_sales"),
        F.coalesce(F.col("units").cast("long"), F.lit(0).cast("long")).alias("units"),
        F.coalesce(F.col("transactions"), F.lit(0).cast("long")).alias("transactions"),
        "top_product",
    )


def _call_cells(presets: DataFrame, calls: DataFrame) -> DataFrame:
    named = with_filter_values(calls, presets, CALLS_FILTERS)
    return named.groupBy(*_filter_columns(CALLS_FILTERS), "customer").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration").alias("dsum"),
        F.count("duration").alias("dcnt"),
    )


def _first_alike(presets: DataFrame, filters: tuple[tuple[str, str], ...]) -> DataFrame:
    """Per ``preset_id``, as ``first_id``, the smallest id of the presets with the same values of ``filters``."""
    # An id on several rows selects by all of them, so it is only like ids with the same rows.
    values = F.sort_array(F.collect_list(F.struct(*[p for p, _ in filters])))
    selections = presets.groupBy("preset_id").agg(values.alias("values"))
    return selections.select("preset_id", F.min("preset_id").over(Window.partitionBy("values")).alias("first_id"))


def _match_calls(presets: DataFrame, calls: DataFrame, alike: DataFrame) -> DataFrame:
    """Cells of calls per ``first_id``, which stands for all presets ``alike`` in their calls filters.

    However many presets there are, a cell is paired at most once per pattern of calls filters.
    """
    firsts = presets.join(alike.where(F.col("preset_id") == F.col("first_id")), "preset_id", "left_semi")
    matched = match_presets(_call_cells(presets, calls), firsts, CALLS_FILTERS)
    return matched.withColumnRenamed("preset_id", "first_id")


def preset_activity_kpis(presets: DataFrame, calls: DataFrame, sales_all: DataFrame) -> DataFrame:
    """Per preset over its filtered calls: calls, called customers, coverage of all sales
    customers (sales filters do not apply) and call durations."""
    alike = _first_alike(presets, CALLS_FILTERS)
    per_selection = _match_calls(presets, calls, alike).groupBy("first_id").agg(
        F.sum("n").alias("calls"),
        F.count_distinct("customer").alias("called_customers"),
        F.sum("dsum").alias("dsum"),
        F.sum("dcnt").alias("dcnt"),
    )
    customers = sales_all.agg(F.count_distinct("customer").alias("customers"))
    out = (
        presets.select("preset_id")
        .join(alike, "preset_id", "left")
        .join(per_selection, "first_id", "left")
        .crossJoin(F.broadcast(customers))
        .select(
            "preset_id",
            F.coalesce(F.col("calls"), F.lit(0).cast("long")).alias("calls"),
            F.coalesce(F.col("called_customers"), F.lit(0).cast("long")).alias("called_customers"),
            "customers",
            "dsum",
            "dcnt",
        )
    )
    return out.select(
        "preset_id",
        "calls",
        "called_customers",
        "customers",
        coverage_pct("called_customers", "customers"),
        F.col("dsum").cast("long").alias("total_minutes"),
        ratio(F.col("dsum"), F.col("dcnt")).alias("mean_minutes"),
    )


def _calls_by_preset_customer(presets: DataFrame, calls: DataFrame, alike: DataFrame) -> DataFrame:
    return _match_calls(presets, calls, alike).groupBy("first_id", "customer").agg(F.sum("n").alias("calls"))


def preset_correlation_kpis(presets: DataFrame, sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Per preset, on its filtered sales and calls: customers analysed, those above the
    global sales per call, the global sales per call itself, and the correlation.

    Cells of both tables are brought together by customer before presets are matched. A customer's
    figures for every preset are then found where its cells are, so that the many pairs of preset
    and customer are never shuffled. The preset totals come from the same cells without customers.
    """
    sales_cells = (
        with_filter_values(sales, presets, SALES_FILTERS)
        .groupBy(*_filter_columns(SALES_FILTERS), "customer")
        .agg(exact_sum("net_sales").alias("sales_total"))
    )
    call_cells = _call_cells(presets, calls).select(*_filter_columns(CALLS_FILTERS), "customer", F.col("n").alias("calls"))
    # Which table a cell is from counts as one more filter, set in every preset.
    filters = (("side", "side"), *SALES_FILTERS, *CALLS_FILTERS)
    cells = (
        sales_cells.withColumn("_f_side", F.lit("sales"))
        .unionByName(call_cells.withColumn("_f_side", F.lit("calls")), allowMissingColumns=True)
        .repartition("customer")
    )
    sides = [
        presets.select("preset_id", F.lit(side).alias("side"), *[p for p, _ in own])
        for side, own in (("sales", SALES_FILTERS), ("calls", CALLS_FILTERS))
    ]
    selections = sides[0].unionByName(sides[1], allowMissingColumns=True)
    # Without cells of a table its sum stays null, which tells who is missing there.
    sums = [F.sum("sales_total").alias("sales_total"), F.sum("calls").alias("calls")]
    both = match_presets(cells, selections, filters).groupBy("preset_id", "customer").agg(*sums)
    totals = cells.groupBy(*_filter_columns(filters)).agg(*sums)
    per_preset = match_presets(totals, selections, filters).groupBy("preset_id").agg(*sums)
    overall = (
        presets.select("preset_id")
        .join(per_preset, "preset_id", "left")
        .select("preset_id", F.coalesce(ratio(F.col("sales_total"), F.col("calls")), F.lit(0.0)).alias("global_roi"))
    )
    is_pair = F.col("customer").isNotNull() & F.col("sales_total").isNotNull() & F.col("calls").isNotNull()
    roi = round0(ratio(F.col("sales_total"), F.col("calls")))
    pair_calls = F.when(is_pair, F.col("calls").cast("double"))
    pair_sales = F.when(is_pair, F.col("sales_total").cast("double"))
    joined = both.join(F.broadcast(overall), "preset_id")
    stats = joined.groupBy("preset_id").agg(
        F.count_if(is_pair).alias("customers"),
        F.count_if(is_pair & (roi > F.col("global_roi"))).alias("above"),
        pearson_r(pair_calls, pair_sales).alias("r_raw"),
    )
    out = overall.join(stats, "preset_id", "left")
    r = F.when(F.col("customers") >= 3, round2(F.col("r_raw")))
    return out.select(
        "preset_id",
        F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"),
        F.coalesce(F.col("above"), F.lit(0).cast("long")).alias("above"),
        "global_roi",
        r.alias("r"),
    ).select("preset_id", "customers", "above", "global_roi", "r", correlation_strength(F.col("r")).alias("strength"))


def preset_visit_pressure(presets: DataFrame, sales: DataFrame, calls: DataFrame) -> DataFrame:
    """``visit_pressure`` for every preset on its filtered sales and calls, kept to its focus segment.

    Each preset's two months are the latest two observed months of its own
    filtered sales. Only lines of some preset's two months are matched again
    with their customers, so the per-customer work covers two months per preset.
    """
    dated = with_filter_values(sales.where(F.col("month_start").isNotNull()), presets, SALES_FILTERS)
    month_cells = dated.groupBy(*_filter_columns(SALES_FILTERS), "month_start").agg(F.count(F.lit(1)).alias("n"))
    preset_months = (
        match_presets(month_cells, presets, SALES_FILTERS).select("preset_id", "month_start").distinct()
    )
    # Each preset's months are bounded by the calendar, so its window stays small.
    newest = F.row_number().over(Window.partitionBy("preset_id").orderBy(F.col("month_start").desc()))
    ranked = preset_months.select("preset_id", "month_start", newest.alias("k")).where(F.col("k") <= 2)
    months_seen = F.max("k").over(Window.partitionBy("preset_id"))
    with_pair = (
        ranked.select("*", months_seen.alias("months_seen"))
        .where(F.col("months_seen") == 2)
        .select("preset_id", "month_start", (F.col("k") == 1).alias("is_last"))
    )
    # Distinct months, bounded by the calendar: a broadcast semi-join prunes the lines.
    needed_months = with_pair.select("month_start").distinct()
    cells = (
        dated.where(F.col("segment").isNotNull() & F.col("customer").isNotNull())
        .join(F.broadcast(needed_months), "month_start", "left_semi")
        .groupBy(*_filter_columns(SALES_FILTERS), "month_start", "segment", "customer")
        .agg(exact_sum("net_sales").alias("s"))
    )
    matched = match_presets(cells, presets, SALES_FILTERS).join(with_pair, ["preset_id", "month_start"])
    focus = presets.select("preset_id", "focus_segment")
    in_focus = matched.join(focus, "preset_id").where(
        F.col("focus_segment").isNull() | (F.col("segment") == F.col("focus_segment"))
    )
    sums = in_focus.groupBy("preset_id", "segment", "customer").agg(
        exact_sum(F.when(F.col("is_last"), F.col("s"))).alias("last_total"),
        exact_sum(F.when(~F.col("is_last"), F.col("s"))).alias("prev_total"),
    )
    alike = _first_alike(presets, CALLS_FILTERS)
    call_counts = _calls_by_preset_customer(presets, calls.where(F.col("customer").isNotNull()), alike)
    return growth_with_calls(sums.join(alike, "preset_id"), call_counts, "preset_id")
