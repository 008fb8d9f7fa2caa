"""Spark jobs that clean, profile and encode rail ticket offers and predict their price band."""
