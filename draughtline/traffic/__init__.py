"""Ship, port and port network analytics based on AIS data only."""
