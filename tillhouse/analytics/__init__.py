"""Business reports computed from the warehouse and the raw table."""
