"""Models trained on the stored approaches."""
