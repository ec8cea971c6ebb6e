"""Reading landed topics and writing records, archives and quarantine tables."""
