"""Column expressions for timestamps, CSV fields and e-commerce events."""
