"""Column builders shared by the jobs: time, calendars, distance and text rules."""
