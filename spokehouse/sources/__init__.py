"""Data sources and sinks: landed files, raw datasets, warehouse tables and scratch storage."""
