"""Models trained on staging data: blocking risk, volume forecasts, sender segments and anomaly scores."""
