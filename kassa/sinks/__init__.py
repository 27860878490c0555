"""Writers for the output stores: keyed upsert stores, quarantine, bulk index lines,
console lines, and a relational database through JDBC."""
