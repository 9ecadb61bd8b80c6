"""Sequential reference implementations used to verify the order-dependent Spark jobs."""
