"""cardwatch: card-payment fraud features, scoring and model monitoring on Spark.

The package turns a raw card-transaction feed and the score log of a fraud
model into the tables a fraud team runs on:

* leak-free per-customer look-back features (``operators.features``),
* point-in-time training sets and time splits (``operators.asof``,
  ``operators.split``),
* class-weighted boosted-tree models kept in a table-backed registry
  (``operators.models``, ``sources.registry``),
* exact ranking metrics computed without collecting rows
  (``operators.ranking``),
* feature and prediction drift against a baseline batch
  (``operators.drift``),
* batch and streaming jobs tying these together (``plans``, ``streaming``).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregates, so the same code runs on a laptop
and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
