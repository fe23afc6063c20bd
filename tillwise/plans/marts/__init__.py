"""Fact, dimension and aggregate tables for BI tools."""
