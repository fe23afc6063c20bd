"""The staging layer: typed, cleaned copies of the raw tables and a quarantine for rejected rows."""
