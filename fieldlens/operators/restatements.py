"""How a territory's sales change from one export to the next.

Every export repeats the territory's whole history, with some lines withdrawn, corrected or
added. Lines have no key, so exports compare as multisets: equal lines are counted in each, and
the counts differ by what was removed or added. See :mod:`fieldlens.sources.uploads` for when lines
are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.operators.common import as_double, exact_sum
from fieldlens.sources.uploads import LINE_COLUMNS, newest_first


def restated_sales(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Per territory and month of its last export but one: what the last export changed.

    ``removed`` and ``added`` count lines, ``change`` is the difference in net sales. Months
    without a changed line, and months that the older export didn't hold, are left out.
    """
    last_two = newest_first(files).where("age <= 2").select("upload_id", "territory", "age")
    # A territory with a single good export has nothing to compare.
    compared = last_two.join(last_two.where("age = 2").select("territory"), "territory")
    lines = sales.join(compared, "upload_id")
    is_new = F.col("age") == 1
    counted = lines.groupBy("territory", *LINE_COLUMNS).agg(F.count_if(is_new).alias("now"), F.count_if(~is_new).alias("before"))
    more = F.col("now") - F.col("before")
    months = counted.groupBy("territory", "month_label").agg(
        F.sum("before").alias("before"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
        F.sum(F.greatest(more, F.lit(0))).alias("added"),
        exact_sum(F.col("net_sales") * more.cast("decimal(18,0)")).alias("change"),
    )
    changed = months.where("before > 0 and removed + added > 0")
    return changed.select("territory", "month_label", "removed", "added", as_double("change").alias("change"))


def sales_line_history(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Every state of each territory's sales lines through its exports.

    One row per distinct line and unbroken run of exports that hold it equally often: ``copies``,
    and the run's ``first_upload`` and ``last_upload`` (null while the newest export still holds it).
    The rows whose run includes an export, each taken ``copies`` times, are that export's sheet.
    """
    per_territory = Window.partitionBy("territory")
    numbered = newest_first(files).withColumn("number", F.max("age").over(per_territory) - F.col("age"))
    exports = numbered.select("upload_id", "territory", "number", "age")
    held = sales.groupBy("upload_id", *LINE_COLUMNS).agg(F.count("*").alias("copies")).join(exports, "upload_id")
    # Of one line's exports, those in a row with equal copies differ from their rank by the same number.
    line = ["territory", *LINE_COLUMNS, "copies"]
    rank = F.row_number().over(Window.partitionBy(*line).orderBy("number"))
    runs = held.withColumn("run", F.col("number") - rank).groupBy(*line, "run").agg(
        F.min_by("upload_id", "number").alias("first_upload"),
        F.max_by("upload_id", "number").alias("last_upload"),
        F.min("age").alias("age"),
    )
    still_held = F.when(F.col("age") > 1, F.col("last_upload"))
    return runs.select(*line, "first_upload", still_held.alias("last_upload"))
