"""Readers and writers for landed pages, CSV files, the live feed, the warehouse and its database copy."""
