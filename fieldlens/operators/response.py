"""Whether calls are followed by sales: by months of delay, and by presented product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.rounding import ratio
from fieldlens.operators.common import as_double, exact_sum

#: Longest delay, in months, between calls and sales.
LONGEST_LAG = 6
#: Months compared before and after a presentation.
MONTHS_AROUND = 3


def sales_response_by_lag(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Per lag: correlation of a month's calls with the sales ``lag`` observed months later.

    Both are taken as deviations from the customer's own mean over all observed months, so large
    customers don't dominate. Only customers with dated sales and dated calls in those months take
    part. ``r`` is null when either side doesn't vary.

    The months of a customer, at most twelve a year, are laid out in its own row, so the only
    shuffles are those that bring a customer's monthly totals together.
    """
    dated = sales.where("month_start is not null")
    observed = dated.select("month_start").distinct()
    place = (F.row_number().over(Window.orderBy("month_start")) - 1).alias("place")
    months = F.broadcast(observed.select("month_start", place, F.count("*").over(Window.partitionBy()).cast("int").alias("months")))

    lines = dated.where("customer is not null").groupBy("customer", "month_start").agg(exact_sum("net_sales").alias("net_sales"))
    visits = calls.where("customer is not null").groupBy("customer", "month_start").agg(F.count("*").alias("calls"))
    cells = lines.withColumn("calls", F.lit(None).cast("long")).unionByName(
        visits.withColumn("net_sales", F.lit(None).cast("decimal(38,4)"))
    )
    cells = cells.join(months, "month_start")

    def by_place(name: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col(name).isNotNull(), F.struct("place", name))))

    customers = cells.groupBy("customer", "months").agg(
        by_place("calls").alias("calls"),
        by_place("net_sales").alias("net_sales"),
        F.sum("calls").alias("all_calls"),
        F.sum("net_sales").alias("all_sales"),
    )
    both = customers.where("size(calls) > 0 and size(net_sales) > 0")

    def deviations(name: str, total: str) -> Column:
        # Times the number of months, which keeps them exact and leaves the correlation as it is.
        value = F.transform(
            F.sequence(F.lit(0), F.col("months") - 1),
            lambda at: (F.coalesce(F.col(name)[at], F.lit(0)) * F.col("months") - F.col(total)).cast("double"),
        )
        return value.alias(name)

    laid_out = both.select("months", deviations("calls", "all_calls"), deviations("net_sales", "all_sales"))
    lags = F.sequence(F.lit(0), F.least(F.lit(LONGEST_LAG), F.col("months") - 1))
    per_lag = laid_out.select("*", F.explode(lags).alias("lag"))
    pairs = per_lag.select("lag", "calls", "net_sales", F.explode(F.sequence(F.lit(0), F.col("months") - 1 - F.col("lag"))).alias("at"))
    found = pairs.select("lag", F.col("calls")[F.col("at")].alias("x"), F.col("net_sales")[F.col("at") + F.col("lag")].alias("y"))
    # F.corr fails where a side doesn't vary.
    correlation = ratio(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return found.groupBy("lag").agg(F.count("*").alias("pairs"), correlation.alias("r"))


def _product(name: Column) -> Column:
    """A product's name as compared: in upper case, without white space at either end."""
    return F.regexp_replace(F.upper(name), r"(?U)^\s+|\s+$", "")


def sales_after_presentation(sales: DataFrame, calls: DataFrame, around: int = MONTHS_AROUND) -> DataFrame:
    """Per product: sales to a customer before and after a call that presented it, against the market.

    A presentation is a customer, product and month with such a call, the customer having dated
    sales. It counts when the ``around`` months on both sides lie within the months of sales. The
    market's figures are the product's sales to everyone in the same months, once per presentation.
    ``lift`` is how much more sales to the customer grew than the market; null unless all four
    figures are above 0.
    """
    dated = sales.where("month_start is not null").withColumn("product", _product(F.col("product_group")))
    span = dated.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    buyers = dated.where("customer is not null").select("customer").distinct()
    named = calls.where("customer is not null and month_start is not null").select(
        "customer", "month_start", F.explode(F.array("product_1", "product_2", "product_3")).alias("named")
    )
    # Left to the joins below, the null check would differ between uses, which then couldn't share a shuffle.
    presented = named.select("customer", "month_start", _product(F.col("named")).alias("product")).where("product is not null").distinct()
    inside = (F.add_months("month_start", -around) >= F.col("first")) & (F.add_months("month_start", around) <= F.col("last"))
    counted = presented.join(buyers, "customer", "left_semi").join(F.broadcast(span), inside).drop("first", "last")

    def sides(amount: Column, before: str, after: str) -> list[Column]:
        is_before = F.col("sold") < F.col("month_start")
        return [exact_sum(F.when(is_before, amount)).alias(before), exact_sum(F.when(~is_before, amount)).alias(after)]

    # Months are compared within the join, so that no row is shuffled once per month around it.
    sold_around = (F.col("sold") != F.col("month_start")) & F.col("sold").between(
        F.add_months("month_start", -around), F.add_months("month_start", around)
    )
    sales_by_month = dated.withColumnRenamed("month_start", "sold")
    cells = sales_by_month.groupBy("customer", "product", "sold").agg(exact_sum("net_sales").alias("net_sales"))
    own = counted.join(cells, ["customer", "product"]).where(sold_around).groupBy("product").agg(
        *sides(F.col("net_sales"), "before", "after")
    )
    # A month's presentations of a product share its market, which is summed once and weighted.
    per_month = counted.groupBy("product", "month_start").agg(F.count("*").alias("presentations"))
    # Summed from the lines, few rows leave each task; the cells would be shuffled again for it.
    market = sales_by_month.groupBy("product", "sold").agg(exact_sum("net_sales").alias("net_sales"))
    weighted = F.col("net_sales") * F.col("presentations")
    everyone = per_month.join(market, "product").where(sold_around).groupBy("product").agg(
        *sides(weighted, "market_before", "market_after")
    )
    totals = per_month.groupBy("product").agg(F.sum("presentations").alias("presentations"))
    joined = totals.join(own, "product", "left").join(everyone, "product", "left")
    figures = ["before", "after", "market_before", "market_after"]
    found = joined.select("product", "presentations", *[as_double(F.coalesce(F.col(name), F.lit(0))).alias(name) for name in figures])
    growth, market_growth = ratio(F.col("after"), F.col("before")), ratio(F.col("market_after"), F.col("market_before"))
    return found.withColumn("lift", F.when(F.least(*figures) > 0, growth / market_growth))
