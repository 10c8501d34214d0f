"""DataFrame transformations for validation, consent and alignment, and their skew-safe helpers."""
