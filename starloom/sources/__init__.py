"""Data sources and storage: feeds, CSV files and warehouse tables."""
