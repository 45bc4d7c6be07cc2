"""Readers and writers for trip files, the zone lookup, CSV deliveries and stored tables."""
