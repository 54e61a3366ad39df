"""Legacy warehouse migration: identifier mapping, table migration and data reconciliation."""
