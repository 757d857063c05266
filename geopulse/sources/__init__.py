"""Readers for the event log, the town table and refresh requests, and the dated sink."""
