"""Product, category and user graphs, and the iterative algorithms that run on them."""
