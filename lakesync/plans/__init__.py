"""Batch jobs that chain the operators: commit protocol, replication runs, resets and retries."""
