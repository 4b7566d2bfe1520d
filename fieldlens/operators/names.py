"""Customers that are called under one spelling and buy under another.

Calls and sales meet by exact name, so a difference in case or spacing hides a customer's sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.common import as_double, exact_sum


def normal_form(name: Column) -> Column:
    """The name without outer white space, each inner run of it as one space, and without case.

    Some letters change length or shape with case (``ß`` and ``SS``, the two small sigmas, ``ẞ``), so
    folding goes to lower case, to upper and back, which takes all forms of a letter to one.
    Spaces are dealt with in between, because Spark shortens a change of case right after another.
    """
    spaced = F.regexp_replace(F.lower(name), r"(?U)\s+", " ")
    return F.lower(F.trim(F.upper(spaced)))


def reconcile_customer_names(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Per called customer without sales under its exact name: its calls and the sales name it stands for.

    Of several sales names with the same normal form the one with the most lines is taken, then the
    smallest. ``net_sales`` are that name's; both are null without a match.
    """
    called = calls.where("customer is not null").groupBy("customer").agg(F.count("*").alias("calls"))
    bought = sales.where("customer is not null").groupBy("customer").agg(
        F.count("*").alias("lines"), exact_sum("net_sales").alias("net_sales")
    )
    unmatched = called.join(bought.select("customer"), "customer", "left_anti")
    most_lines = F.min(F.struct((-F.col("lines")).alias("fewest"), F.col("customer").alias("match"), "net_sales")).alias("best")
    known = bought.groupBy(normal_form(F.col("customer")).alias("form")).agg(most_lines)
    joined = unmatched.withColumn("form", normal_form(F.col("customer"))).join(known, "form", "left")
    return joined.select("customer", "calls", "best.match", as_double("best.net_sales").alias("net_sales"))
