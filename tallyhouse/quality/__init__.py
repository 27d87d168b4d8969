"""Data quality checks for deliveries and warehouse tables."""
