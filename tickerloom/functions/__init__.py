"""Column expressions. They are all native, and independent of ANSI mode and session time zone."""
