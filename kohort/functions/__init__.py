"""Column-level helpers: date parsing, text cleanup and distribution tails."""
