"""Input tables, the product dimension and table storage."""
