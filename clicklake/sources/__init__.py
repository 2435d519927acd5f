"""Reading landing tables, feed files and topics; the versioned table store."""
