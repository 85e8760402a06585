"""Data sources and sinks: input tables, provider responses, stored tables and flat files."""
