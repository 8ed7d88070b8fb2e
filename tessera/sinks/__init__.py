"""Writers: CSV, JSON arrays, XML, versioned tables and key-value items."""
