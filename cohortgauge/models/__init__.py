"""Statistical models fitted on sufficient statistics aggregated in Spark."""
