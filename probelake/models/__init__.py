"""Statistical models fitted to the logs."""
