"""Ingestion jobs that fetch feed responses for scheduled runs and parse responses and messages into records."""
