"""Lending data warehouse: five reporting snapshots with their refreshes, audits and reports."""
