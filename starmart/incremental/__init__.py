"""Incremental loads that update warehouse tables without a full reload."""
