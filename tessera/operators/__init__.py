"""DataFrame operators: relational, ordering, text, numeric, social, graph, search, ML."""
