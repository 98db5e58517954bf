"""Data quality tests and audits for every layer, from the raw sources to the fact table."""
