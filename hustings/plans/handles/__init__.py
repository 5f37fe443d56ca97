"""Extract MPs' social handles from their profile pages and keep the handle table up to date."""
