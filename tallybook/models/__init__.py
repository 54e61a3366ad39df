"""Statistical models on the betting and payment data, trained and scored with Spark."""
