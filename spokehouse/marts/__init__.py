"""Data marts: the dimension and fact tables that analysts query."""
