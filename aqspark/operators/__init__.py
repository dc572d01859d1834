"""DataFrame operators: filters, dimension joins, aggregates, windows, top-k."""
