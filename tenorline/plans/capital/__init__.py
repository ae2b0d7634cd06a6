"""Daily economic capital forecast for a fall in interest rates."""
