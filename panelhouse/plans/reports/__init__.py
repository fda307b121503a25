"""Reports on the warehouse, the observation feed and the audit log."""
