"""Column expressions: parsing raw text, exact arithmetic, statistics, labels and geography."""
