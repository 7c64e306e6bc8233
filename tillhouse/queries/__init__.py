"""Built-in jobs that run on a dataset folder. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` holds the tables read by ``tillhouse.sources.dataset``. It is never modified: jobs that
write use their own copy in the shared scratch folder. Run timestamps are fixed so that results are
reproducible. Each ``*_sql`` module holds DuckDB reference queries to cross-check the matching job module.
"""
