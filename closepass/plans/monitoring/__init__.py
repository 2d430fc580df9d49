"""Reports on the health of the feeds, the topic and the stored table."""
