"""tomelab: review analytics, recommendation and machine learning as Spark DataFrame jobs.

Every public function maps DataFrames to DataFrames (or writes tables) and keeps the
heavy work on executors.  Small fitted models (weights, centroids, coefficients)
are the only state that travels through the driver.
"""

__all__ = ["session"]
