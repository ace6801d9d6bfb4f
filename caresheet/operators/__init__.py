"""``DataFrame -> DataFrame`` building blocks: exclusions, top-1 per group, lookups."""
