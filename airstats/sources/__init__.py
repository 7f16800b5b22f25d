"""Readers for flight files, handover files, line tables and snapshots."""
