"""Field-operations analytics on Spark.

Jobs over the tables of a field-sales ERP: geofence checks for sales visits and
attendance punches, attribution of orders, invoices and payments to field reps,
activity reports, change-log to signed event batches, and an audit of
single-use sign-in tickets.  Every job is a function from DataFrames to a
DataFrame built from Spark SQL expressions, so Catalyst plans the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
