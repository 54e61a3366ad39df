"""Read-only reports on bet legs and the daily mart."""
