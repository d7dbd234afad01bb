"""DataFrame operators that handle heavily skewed keys."""
