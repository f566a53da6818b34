"""Transaction-risk analytics on Spark.

Aligns raw payment feeds to one model schema, derives per-customer recency and
velocity features, profiles the data, prepares balanced training sets, trains
and tunes MLlib classifiers, scores payments with a two-model ensemble and
reports on the scores. Every job is a DataFrame plan; nothing passes whole
through the driver.
"""

__version__ = "0.1.0"
