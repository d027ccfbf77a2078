"""Jobs that replay the topics to decode, log, archive and validate their messages."""
