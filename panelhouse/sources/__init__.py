"""Readers and writers for landed inputs, warehouse tables and staged CSV files."""
