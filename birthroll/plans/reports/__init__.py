"""Published reports: maps, listings, trends and subtotals."""
