"""General-purpose DataFrame operators designed to handle arbitrary key skew."""
