"""Models that predict what the rules can't determine. Each is trained on past data only and tested on later data."""
