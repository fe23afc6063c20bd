"""Pricing analysis of sold and delivered items."""
