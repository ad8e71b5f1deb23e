"""Spark-native loader for a handmade-goods marketplace warehouse and its monthly customer report.

Four differently shaped order feeds are conformed into one de-duplicated record, dimensions and
the order fact are upserted by natural key with stable surrogate ids, and a customer-by-month
report (the *mart*) is kept current by recomputing only customers whose data changed since the
last logged load.
"""

__all__ = ["schemas"]
