"""``DataFrame -> DataFrame`` operators: facts, aliases, reports, streaks and checks."""
