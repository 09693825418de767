"""Warehouse tables and the restartable jobs that load, repair and aggregate them."""
