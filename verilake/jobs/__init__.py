"""Ready-made jobs of (spark, folder) over a folder of shop tables stored as parquet.

Each job reads the tables it needs from ``{folder}/{table}.parquet``, applies the
operator with the shop's fixed parameters (report dates, thresholds) and returns the
result DataFrame without collecting it.
"""
