"""DataFrame transformations that build cargo voyages from agent reports and AIS port calls."""
