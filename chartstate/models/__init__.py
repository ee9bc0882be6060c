"""Models of video behaviour, trained and scored on Spark."""
