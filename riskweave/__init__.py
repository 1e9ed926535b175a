"""riskweave: card-transaction fraud analytics on Spark.

The package profiles transaction tables, measures fraud rates and losses by
segment, back-tests review rules, builds model features, trains and explains
risk models, and turns model scores into thresholds, lift curves and tiered
review queues.  Every operator is a DataFrame-to-DataFrame function (or a
``pyspark.ml`` stage) so the work is planned by Catalyst and runs on the
cluster; only bounded summaries (split points, model parameters) ever reach
the Spark driver.
"""

__version__ = "0.1.0"
