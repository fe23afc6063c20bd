"""Jobs that ingest exports into the warehouse and keep its tables up to date."""
