"""Models of frame content and camera behavior, trained and applied with Spark."""
