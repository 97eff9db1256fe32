"""What jobs need from the cluster besides queries: shared storage and concurrent actions."""
