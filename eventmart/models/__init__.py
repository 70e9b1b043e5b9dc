"""Business models. Unless noted otherwise, they read from the event mart, not the raw feeds."""
