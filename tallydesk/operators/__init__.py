"""Domain-independent DataFrame operators that stay parallel under key skew."""
