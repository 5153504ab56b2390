"""Fleet-level analytics: brands, models, usage and panel size."""
