"""fieldlens: field-sales analytics on Spark.

From a table of sales lines and a table of sales-rep calls, fieldlens computes
revenue trends and rankings, product growth quadrants, call coverage and
activity mix, sales-per-call ratios, the correlation between calls and sales,
and customer scorecards, as composable DataFrame operators.

Subpackages:

* ``fieldlens.sources``: reading, typing, publishing and exporting tables.
* ``fieldlens.functions``: column expressions for dates, rounding and labels.
* ``fieldlens.operators``: the report operators, DataFrame in, DataFrame out.
* ``fieldlens.plans``: whole reports, saved presets and per-territory runs.
* ``fieldlens.streaming``: continuous ingestion and live aggregates.
* ``fieldlens.jobs``: one ``(spark, base_dir)`` job per report.
"""
