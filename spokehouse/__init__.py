"""A bike-share data warehouse on Spark that builds a Data Vault and data marts from landed files."""

__version__ = "0.1.0"
