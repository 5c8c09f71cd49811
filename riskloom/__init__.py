"""riskloom: payment-risk analytics on Spark.

Transactions land from a stream, pass a quality gate (rejects go to dead
letters), are staged, enriched with the merchant dimension and rolled up into
per-user velocity features, hourly metrics and rule-based risk tiers. A random
forest is trained on the user features and scores payments in batch or on a
stream, and the prediction log and topic offsets feed monitoring queries and
alerts.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans the whole job and the work stays
on the executors. ``riskloom.jobs`` wires the operators to tables stored as
Parquet under one folder.
"""

__version__ = "0.1.0"
