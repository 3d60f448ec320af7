"""Readers and writers: the request source, the raw archive and serving tables."""
