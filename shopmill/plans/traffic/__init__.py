"""Jobs that process the site activity log."""
