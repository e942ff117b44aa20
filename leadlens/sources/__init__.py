"""Readers and writers for campaign data."""
