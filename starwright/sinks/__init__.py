"""Writers for destinations outside the warehouse: databases and file exports."""
