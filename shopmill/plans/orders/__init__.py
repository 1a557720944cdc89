"""Jobs that process shop orders and order lines."""
