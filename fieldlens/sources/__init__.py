"""Storage I/O for source tables, the output lake and scratch directories."""
