"""Models trained on historical orders."""
