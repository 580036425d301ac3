"""Column expressions: archive keys, wall-clock trip times, calendar parts, geometry."""
