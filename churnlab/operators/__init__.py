"""DataFrame-to-DataFrame operators: cleaning, schema and roles, profiling,
quantiles, feature encoding, sampling, models, evaluation and keyed merges."""
