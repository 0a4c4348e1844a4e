"""Reports and derived tables about signings, users and the archive."""
