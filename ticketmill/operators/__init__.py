"""Skew-resistant DataFrame transformations. None of them sends a hot key or group to a single task."""
