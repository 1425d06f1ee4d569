"""A PySpark pipeline that loads e-commerce events from raw CSV into a star schema, with checks, reports and models."""
