"""Readers for the event feeds, files, databases and polled endpoints."""
