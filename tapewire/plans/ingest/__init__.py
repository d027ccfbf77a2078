"""Jobs that validate, publish, archive and audit landed provider responses."""
