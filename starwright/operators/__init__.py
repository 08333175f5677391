"""Generic DataFrame operators, independent of any data model."""
