"""Structured Streaming forms of the profile, volume, archive and merge jobs."""
