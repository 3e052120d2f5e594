"""Readers: warehouse tables, hand-made CSV uploads, generated stand-in data."""
