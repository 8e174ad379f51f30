"""Jobs: feature tables, label tables, audits and reports.

Each job module has pure functions from DataFrames to a DataFrame, plus
``run_*`` functions of ``(spark, root)`` that read the source tables under
``root``, build the result, write it where the job calls for a table, and
return it.
"""
