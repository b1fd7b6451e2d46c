"""Table-level operators over flights, lookups, deliveries and logs."""
