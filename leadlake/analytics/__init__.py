"""Business analytics over the four feeds. Every function takes typed but uncleaned feed data."""
