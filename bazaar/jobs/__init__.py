"""Runnable jobs: each takes a Spark session and the folder of bronze tables.

A job reads the bronze tables it needs from ``data_dir`` (files named
``bronze_<table>.parquet``), runs a plan from :mod:`bazaar.plans`, stores
what the warehouse stores (under the session's lake root, in a sub folder of
its own for this input), and returns the resulting DataFrame without
collecting it.
"""
