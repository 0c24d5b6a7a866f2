"""Query plans: DataFrame-in, DataFrame-out functions for each result table."""
