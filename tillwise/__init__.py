"""Load, profile, clean and analyse online marketplace pricing data with Spark."""
