"""Diagnostic audits for data arrival, schema drift and data loss."""
