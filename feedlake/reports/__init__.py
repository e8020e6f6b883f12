"""Read-only reports on feeds, channels, authors and job health."""
