"""Models trained on order history. Each is trained only on data available before a cutoff."""
