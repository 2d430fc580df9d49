"""JSON formats for feed responses and topic messages."""
