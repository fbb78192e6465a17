"""Load plans that map API responses to target tables and define the load order."""
