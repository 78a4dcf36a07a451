"""DataFrame operators: raw records, cleaning, profiling, ranks, quantiles, outliers, features, models."""
