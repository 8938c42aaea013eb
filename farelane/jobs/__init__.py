"""Entry points that modify a warehouse. Each is safe to rerun after an interruption."""
