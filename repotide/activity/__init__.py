"""Reports and live tables across the event topics: pull requests, issues, refs and people."""
