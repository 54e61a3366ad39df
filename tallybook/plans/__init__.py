"""The jobs that build and maintain the daily, recent and monthly marts."""
