"""Generic DataFrame operators that are independent of the catalogue's schemas."""
