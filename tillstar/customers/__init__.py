"""Customer data beyond orders: profiles, imported tier periods and identity resolution."""
