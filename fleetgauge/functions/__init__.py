"""Column functions. All are built-in expressions, independent of the session's time zone and ANSI mode."""
