"""Raw feed processing: routing to typed topics, record repair and health monitoring."""
