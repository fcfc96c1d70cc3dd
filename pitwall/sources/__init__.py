"""Readers: the raw feed tables, feed files (CSV / JSON) and SQL tables over them."""
