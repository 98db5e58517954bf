"""Structured Streaming jobs that keep warehouse tables up to date. Each can be safely restarted at any point."""
