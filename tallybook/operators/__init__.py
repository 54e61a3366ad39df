"""Generic DataFrame and table operators with no betting-specific logic."""
