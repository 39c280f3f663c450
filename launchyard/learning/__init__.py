"""Statistical models of launches and missions."""
