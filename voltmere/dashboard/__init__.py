"""Battery dashboard metrics: daily views, tiles, date range totals and a cube."""
