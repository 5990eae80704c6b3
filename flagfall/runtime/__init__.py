"""What the operators need from a running cluster: a session, shared scratch space and concurrent actions."""
