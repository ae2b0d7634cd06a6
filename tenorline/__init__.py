"""Interest-rate risk analytics on Spark: hedge losses, capital forecasts and their publication."""

__version__ = "0.1.0"
