"""ML models trained on the linked data and stored as warehouse tables."""
