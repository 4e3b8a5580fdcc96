"""The jobs of the three data sets, each a lazy DataFrame plan.

Each job comes in two forms: a function over DataFrames with its parameters,
and a ``run_*`` function of (spark, tables_dir) that reads the Parquet tables
of a folder and applies the job with its default parameters.
"""
