"""Reusable, skew-resistant DataFrame operators that avoid sending all rows of a hot key to a single task."""
