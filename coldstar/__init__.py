"""Cold-start rating analytics on Spark.

Loads and cleans review-site tables (businesses, reviewers, reviews, check-ins
and scoring requests), profiles them, derives per-entity features, routes each
request to a cold-start segment by what is known about its user and business,
scores requests with baselines, factorisation and per-segment models, and
blends and ranks the results into submissions and recommendations.

Every job is a function from DataFrames to DataFrames; models come from
``pyspark.ml``.  Nothing but vocabularies, model parameters and metrics is
brought to the Spark driver.
"""

__version__ = "0.1.0"
