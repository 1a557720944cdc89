"""Product catalogue jobs: unit sales, co-purchases and category rollups."""
