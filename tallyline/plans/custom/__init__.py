"""Examples of building custom rollups from the library's operators."""
