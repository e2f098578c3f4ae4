"""Type casting and profiling for the product table."""
