"""Delivery of exported events to a product analytics service, with a sync log that tracks accepted events."""
