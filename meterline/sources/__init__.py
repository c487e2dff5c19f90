"""Readers and writers at the edges: trip files, the message topic, uploads,
the zone lookup and the trip archive."""
