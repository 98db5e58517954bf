"""Data Vault hubs, links and satellites for trips, stations and regions, and the tables derived from them."""
