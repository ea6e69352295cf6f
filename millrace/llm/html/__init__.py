"""Extract the main text of web pages. See `extraction` for the entry points."""
