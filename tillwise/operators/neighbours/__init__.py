"""Exact neighbour searches over spatially partitioned points ``(customer_id, x, y, z)``."""
