"""Clean, parse and validate raw feeds for loading into the operational tables."""
