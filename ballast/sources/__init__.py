"""Typed reads of the warehouse tables and the JSON feed sink."""
