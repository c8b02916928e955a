"""Models trained on the archive. Each can be fitted, applied and evaluated on held-out data."""
