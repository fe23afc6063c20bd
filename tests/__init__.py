"""Tests for the jobs and their underlying operators."""
