"""Card deposits: processors, fees, declines and reconciliation with the gateway."""
