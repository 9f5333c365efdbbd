"""Data sources and sinks: topics, tables, databases and the schema registry."""
