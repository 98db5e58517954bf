"""Jobs that ingest landed archives, trip files, feed snapshots and weather data into the raw layer."""
