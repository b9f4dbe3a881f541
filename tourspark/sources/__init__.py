"""Table specs, typed scans and snapshot writes."""
