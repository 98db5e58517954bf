"""Domain-agnostic DataFrame operators that Spark lacks. All handle skew: none sends a hot key to a single task."""
