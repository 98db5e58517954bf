"""Reports on ridership, flows, durations, availability and the station network."""
