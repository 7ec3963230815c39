"""DataFrame operators: ordering, quantiles, PSI, metrics, splits, scaling, sampling, registry, validation, training."""
