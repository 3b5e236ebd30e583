"""I/O for input tables, monthly stages, the zone CSV and shared directories."""
