"""Analytical reports built on the warehouse's star schema."""
