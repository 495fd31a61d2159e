"""Data sources and sinks: landing tables, CSV folders, versioned tables and databases."""
