"""spendscore: measure how well administrative units turn health spending into outcomes.

The package is a set of DataFrame -> DataFrame operators and the jobs built from
them. Raw extracts are cleaned, keyed and joined into one row per unit (bronze,
silver), scored on a 0-100 efficiency index, ranked and clustered (gold), and
summarised into report tables. Every step is declared with the DataFrame API so
Catalyst can prune columns, push filters into the Parquet scans and plan the
shuffles; nothing funnels the data through the Spark driver or a single task.

Layout:

- ``functions``: Column expressions (unit keys, amount parsing, safe ratios).
- ``operators``: reusable DataFrame operators (filters, reshaping, joins,
  aggregates, scaling and scoring, distributed ranking, K-Means segments).
- ``sources``: reading the raw tables, CSV scans and layer-table writes.
- ``plans``: the jobs themselves, each a function of ``(spark, data_dir)``.
- ``streaming``: the incremental allocation cleanup over a fragment stream.
"""

__version__ = "0.1.0"
