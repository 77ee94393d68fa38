"""Domain-agnostic DataFrame operators, designed to stay parallel under key skew."""
