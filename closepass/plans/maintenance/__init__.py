"""Jobs that compact, clean, correct and export the stored table."""
