"""Jobs that process the forum's hot lists."""
