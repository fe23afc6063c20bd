"""The batch jobs.

Every job takes a session and a source of tables and returns a DataFrame. Jobs that store tables
also take a warehouse; without one they write to a new warehouse in the shared scratch folder.
"""
