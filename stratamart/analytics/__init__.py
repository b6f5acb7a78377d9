"""Read-only analytics reports on the star schema."""
