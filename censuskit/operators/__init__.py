"""DataFrame operators: cleaning, statistics, sampling, features, models, metrics."""
