"""Models trained on historical data to support alerts and set their thresholds."""
