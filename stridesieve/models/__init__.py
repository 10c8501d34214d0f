"""Models trained on the validated and curated sensor data."""
