"""Models built on run history: forecasting, workload clustering and incident detection."""
