"""Reading the tracker's tables, cleaning raw files and writing run outputs."""
