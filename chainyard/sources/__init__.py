"""Readers for master data, the event log and the JSON Lines feed."""
