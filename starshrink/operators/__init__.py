"""DataFrame operators: effect estimator, sweeps, models, results table, split, ordering, recommendation, joint fit."""
