"""Statistical models of damage and volume, fitted and applied on Spark."""
