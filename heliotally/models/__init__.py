"""Statistical models of device output: fits, forecasts, baselines and clusters."""
