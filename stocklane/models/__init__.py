"""Statistical models. To avoid leakage, each is trained only on data available before the rows it scores."""
