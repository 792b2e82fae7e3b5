"""DataFrame operators: statistics, predictors, evaluation, recommendation, sketches."""
