"""Spark jobs for close approach feeds: daily run -> feed response -> topic message -> stored row."""
