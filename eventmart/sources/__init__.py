"""Readers for the export feeds, their JSON dumps, and job and run logs."""
