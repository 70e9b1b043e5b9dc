"""Data quality and cost checks. Each check returns its violations; an empty result is a pass."""
