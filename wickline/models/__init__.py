"""Statistical models of returns, risk and activity."""
