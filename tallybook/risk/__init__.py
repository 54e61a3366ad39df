"""Risk analytics for online customers."""
