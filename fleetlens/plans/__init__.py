"""End-to-end jobs over named tables in a data folder, each a lazy DataFrame."""
