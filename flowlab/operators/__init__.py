"""DataFrame-in, DataFrame-out operators: profiling, sampling, statistics,
features, evaluation, classifiers, run histories and neural training."""
