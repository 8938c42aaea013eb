"""Data sources and sinks: landing folders, warehouse tables, caches and databases."""
