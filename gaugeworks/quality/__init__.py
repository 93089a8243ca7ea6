"""Data quality checks for API replies, history tables and sensors, plus table maintenance."""
