"""SKU analytics: GMV concentration, backlog heavy hitters and clearance history."""
