"""DataFrame-level operators: filters, aggregates, ranking, scaling, reshaping and profiling."""
