"""Models trained on event data. Each is fit on an explicit training split and evaluated on the held-out events."""
