"""Jobs over the account snapshot and its change feed."""
