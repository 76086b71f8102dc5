"""corsia: city traffic analytics, course statistics and churn/price models on Spark.

Everything is a function from DataFrames to DataFrames built on the public
DataFrame, Structured Streaming and MLlib APIs.  ``corsia.plans`` binds the
operators to the project's tables; each job there takes ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
