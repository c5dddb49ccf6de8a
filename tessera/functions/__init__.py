"""Column-level functions: tokenisers, string helpers and SQL function registration."""
