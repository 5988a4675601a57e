"""shelfwise: book recommendations from a reader shelf log, built on Spark.

The library prepares reproducible training data from a shelf log, trains and
serves matrix-factorisation models, retrieves each reader's top books exactly
or through a distributed approximate index, and scores the results with RMSE,
MAP, NDCG and precision. A change feed of shelf events is ingested as a stream
and merged into the shelf state.

Every function takes and returns Spark DataFrames; the caller owns the session
and the storage paths.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
