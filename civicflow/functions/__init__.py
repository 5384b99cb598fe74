"""Column-level helpers: JSON access, date parsing, status classes and text folding."""
