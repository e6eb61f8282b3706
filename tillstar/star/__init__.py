"""The star schema: typed orders, four dimension tables and the sales fact table."""
