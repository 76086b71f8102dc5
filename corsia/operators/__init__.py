"""DataFrame operators: relational, ordering, aggregates, joins, stores, graphs, models."""
