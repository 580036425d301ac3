"""Reading the input tables and publishing output tables and views."""
