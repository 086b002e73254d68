"""I/O for input folders, stored tables, dated exports, documents and web APIs."""
