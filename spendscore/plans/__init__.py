"""The jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

- ``extracts``: cleanup of cut budget-document rows, quarantine, repeated pages.
- ``bronze``, ``silver``, ``gold``: the layered pipeline and its stored tables.
- ``reports``: views behind the report tables and charts.
- ``quality``: key counts, coverage, spelling variants, conflicts, profiles.
- ``national``: views of the fixed national tables.
- ``sensitivity``: rank movement under other offsets and outcome weights.
"""
