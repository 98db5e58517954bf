"""Jobs that orchestrate multiple warehouse layers."""
