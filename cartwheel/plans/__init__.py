"""Load plans: clean deliveries, load the landing tables, and build, refresh and maintain the star schema."""
