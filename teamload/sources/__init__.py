"""Table schemas, reading, versioned writing, JSON export and image manifests."""
