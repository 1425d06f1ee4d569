"""Sales, customer and pricing reports built on the star schema."""
