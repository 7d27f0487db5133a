"""End-to-end jobs: orchestrating a run's stages, publishing its results and refreshing them."""
