"""Tables updated incrementally from streams of AIS records and agent report files."""
