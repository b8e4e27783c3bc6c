"""Statistical models: denial risk, member cost and billing anomalies."""
