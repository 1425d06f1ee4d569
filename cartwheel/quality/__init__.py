"""Data quality checks for delivered files, the landing table and the star schema."""
