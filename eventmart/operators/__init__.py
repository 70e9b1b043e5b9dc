"""Skew-resistant DataFrame transformations that never send all rows of a hot key to one task."""
