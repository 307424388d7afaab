"""Reports and audits over telemetry, stored totals and the run log."""
