"""starshrink: rating analytics on Spark.

Loads and validates rating logs and movie catalogues, makes repeatable
stratified splits with no unseen held-out user or movie, fits additive bias
models (mean plus movie, user, genre and time effects, with shrinkage and
minimum support), tunes the shrinkage over a grid in one plan, and compares
models by RMSE against a target.
"""
