"""The seven business questions about what drives product sales."""
