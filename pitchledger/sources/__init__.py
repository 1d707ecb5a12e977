"""Data sources and sinks: datasets, landing storage, the warehouse and file exports."""
