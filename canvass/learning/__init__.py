"""Models trained on historical applications and recommendations."""
