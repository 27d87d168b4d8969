"""Read-only analytical queries on revenue, customers, craftsmen and products."""
