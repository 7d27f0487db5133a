"""Trade statistics computed from a run's voyages."""
