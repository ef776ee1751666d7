"""Plan compliance checks for contributions and loans."""
