"""Read-only player, data quality and model analytics, implemented as DataFrame transformations."""
