"""Models trained on the warehouse: categories, lead times, repeat orders and tastes."""
