"""Jobs that process the payment provider's settlement files."""
