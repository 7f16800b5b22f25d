"""Validation rules, keyed loads, audits and exports for the warehouse table."""
