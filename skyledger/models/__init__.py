"""Statistical models fitted to the observation archive."""
