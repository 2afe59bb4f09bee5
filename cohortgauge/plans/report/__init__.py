"""End-to-end generation of the published report's tables and chart data."""
