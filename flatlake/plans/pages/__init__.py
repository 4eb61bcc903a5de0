"""Parse fetched listing pages into listing rows."""
