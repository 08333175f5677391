"""Sources, column mappings and star schema for the wholesale warehouse."""
