"""Retail recommendation and customer-insight jobs on Spark.

The package turns a product catalog, reviews, a click stream and shopper
requests into cleaned tables, popularity reports, customer segments,
recommendations, basket rules, product embeddings and distribution
statistics.  Every operator takes and returns DataFrames, so one Catalyst
plan covers a whole job and all customers are served in one pass.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
