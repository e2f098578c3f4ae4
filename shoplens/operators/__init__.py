"""DataFrame transformations and fitted preprocessing steps."""
