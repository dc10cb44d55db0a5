"""Data sources and sinks: files, the warehouse, a relational database and the store."""
