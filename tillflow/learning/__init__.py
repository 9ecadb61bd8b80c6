"""Models trained on the shop's history. Each is trained on data before a cutoff and evaluated on data after it."""
