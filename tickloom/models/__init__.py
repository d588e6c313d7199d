"""Statistical models fitted to the market data feeds."""
