"""Business reports on the star schema."""
