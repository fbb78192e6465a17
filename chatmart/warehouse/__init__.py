"""Warehouse tables, generated dimensions and reporting views."""
