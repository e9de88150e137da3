"""Jobs: operators bound to a data folder, parameters and outputs."""
