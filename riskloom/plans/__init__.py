"""Multi-step plans: the scheduled refresh, weekly training and layer registration."""
