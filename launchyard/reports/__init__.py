"""Reports over the star schema."""
