"""Reading, typing, publishing and exporting the sales and calls tables."""
