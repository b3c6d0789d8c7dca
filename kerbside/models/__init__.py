"""Models and graph analyses built from the stored ride data."""
