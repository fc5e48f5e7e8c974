"""Table-level operators over line tables and the typed tables parsed from them."""
