"""Read-only analyses of the warehouse and the raw feed."""
