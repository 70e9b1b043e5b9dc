"""Refresh plans: the jobs that read the feeds and keep the stored tables up to date."""
