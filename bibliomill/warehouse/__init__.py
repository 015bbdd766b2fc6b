"""Build, validate and query the star schema."""
