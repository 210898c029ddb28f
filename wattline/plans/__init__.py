"""Jobs over a folder of grid tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``grid_log``, ``grid_series``, ``grid_export``,
``grid_responses`` and ``grid_deliveries`` as Parquet.  Jobs set the session
up (UTC, see ``wattline.session.prepare``), read only the tables they need and
leave execution to Spark.
"""
