"""End-to-end jobs and the named queries built on them.

Every query is a function of ``(spark, folder)``: it reads the tables it
needs from ``folder`` (``<folder>/<table>.parquet``) and returns a DataFrame.
"""
