"""What each customer will buy in the next three months.

Sales to a customer vary in proportion to their size, so everything is predicted as square roots:
a weighted sum of what the customer bought lately, over 1, 2, 3, 6 and 12 months. The weights are
those that would have predicted the three quarters before best, fitted by least squares. Only
fixed sums over all customers travel to solve for them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.common import as_double, exact_sum

HORIZON = 3
WINDOWS = (1, 2, 3, 6, 12)
#: Earlier quarters whose sales the weights are fitted to.
FITTED = 3


def _root(first: int, months: int) -> Column:
    """Square root of the sales in ``months`` months from age ``first`` on, scaled to the horizon."""
    inside = F.col("age").between(first, first + months - 1)
    total = as_double(exact_sum(F.when(inside, F.col("net_sales"))))
    return F.sqrt(F.greatest(total, F.lit(0.0)) * HORIZON / months)


def _weights(sums: dict, start: int) -> list[float]:
    """Least-squares weights from the quarters that ended ``start`` months ago and earlier."""
    size = len(WINDOWS)
    total = sum(np.array(sums.get(start + HORIZON * back, [0.0] * (size * size + size))) for back in range(1, FITTED + 1))
    products, targets = total[: size * size].reshape(size, size), total[size * size :]
    return np.linalg.lstsq(products, targets, rcond=1e-9)[0].round(6).tolist()


def forecast_customer_sales(sales: DataFrame) -> DataFrame:
    """Per customer with a dated line: ``actual``, ``expected`` and ``forecast`` net sales.

    ``actual`` covers the latest three months, ``expected`` is what earlier lines alone predict for
    them, and ``forecast`` covers the three months to come. Both predictions are made alike and are
    never negative. The weights are fitted when this is called.
    """
    dated = sales.where("customer is not null and month_start is not null")
    latest = sales.agg(F.max("month_start").alias("latest"))
    monthly = dated.groupBy("customer", "month_start").agg(exact_sum("net_sales").alias("net_sales"))
    age = F.months_between("latest", "month_start").cast("int").alias("age")
    aged = monthly.crossJoin(F.broadcast(latest)).select("customer", "net_sales", age)

    starts = [HORIZON * back for back in range(FITTED + 2)]
    customers = aged.groupBy("customer").agg(
        exact_sum(F.when(F.col("age") < HORIZON, F.col("net_sales"))).alias("actual"),
        *[F.array(*[_root(start, months) for months in WINDOWS]).alias(f"from_{start}") for start in starts],
    )
    # The window as long as the horizon is what came of the predictions made before it.
    outcome = WINDOWS.index(HORIZON)
    examples = F.array(
        *[
            F.struct(F.lit(start).alias("start"), F.col(f"from_{start}").alias("x"), F.col(f"from_{start - HORIZON}")[outcome].alias("y"))
            for start in starts[1:]
        ]
    )
    rows = customers.select(F.explode(examples).alias("example")).select("example.*")
    places = range(len(WINDOWS))
    products = [F.sum(F.col("x")[left] * F.col("x")[right]) for left in places for right in places]
    fitted = rows.groupBy("start").agg(F.array(*products, *[F.sum(F.col("x")[left] * F.col("y")) for left in places]).alias("sums"))
    sums = {row.start: row.sums for row in fitted.collect()}

    def predicted(start: int) -> Column:
        root = sum(F.col(f"from_{start}")[place] * weight for place, weight in enumerate(_weights(sums, start)))
        return F.pow(F.greatest(root, F.lit(0.0)), F.lit(2.0))

    return customers.select(
        "customer", as_double("actual").alias("actual"), predicted(HORIZON).alias("expected"), predicted(0).alias("forecast")
    )
