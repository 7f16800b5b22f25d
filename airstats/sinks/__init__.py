"""Writers for sorted CSV output and for the tables that the jobs maintain."""
