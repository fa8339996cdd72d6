"""biaslab: rating analytics on Spark.

Load and validate user-item rating logs, split them reproducibly, fit an additive
model of shrunk item, user, popularity, time and genre effects, tune it, and report
its error on held-out ratings. Every operator takes and returns DataFrames and
runs as ordinary Spark jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
