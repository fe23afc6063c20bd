"""Chart datasets for exploratory data analysis (EDA) of the raw tables."""
