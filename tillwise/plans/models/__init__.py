"""Models trained on sales data, each evaluated on a holdout set or against a baseline."""
