"""General-purpose, skew-resistant DataFrame operators that never require a whole group to fit in one task."""
