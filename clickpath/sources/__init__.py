"""Readers for the raw tables and for headered CSV text."""
