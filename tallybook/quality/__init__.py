"""Data quality checks that find invalid or missing input data and measure its impact on reporting."""
