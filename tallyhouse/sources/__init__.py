"""Order source systems, their readers, and normalization to a common staging schema."""
