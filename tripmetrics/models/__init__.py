"""Models trained on trip data: tariffs, durations, tips, demand and anomaly detection."""
