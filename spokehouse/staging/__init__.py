"""Staging layer that parses raw trips and feed documents into typed rows."""
