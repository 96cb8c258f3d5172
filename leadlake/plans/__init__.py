"""Jobs that build and maintain the landing, source, curated and consumption layers."""
