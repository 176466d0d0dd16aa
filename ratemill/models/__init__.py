"""Statistical models of the rates: trends, volatility, co-movement and clusters."""
