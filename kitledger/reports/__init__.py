"""Read-only reports. Each has a DataFrame transformation and an entry point that reads from a data directory."""
